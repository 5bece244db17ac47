-- Each ledger row's new shipper and buyer code. (DuckDB)
WITH branches (branch_code, tag, place) AS (
    VALUES ('21', 'cho', 1), ('34', 'fun', 2), ('35', 'ich', 3), ('23', 'nak', 4), ('22', 'suz', 5)
),
maps AS (
    SELECT *,
        coalesce((SELECT arg_min(branch_code, place) FROM branches
                  WHERE contains(lower(file_name), tag)), '99') AS branch_code
    FROM code_maps
    WHERE old_code <> '' AND new_code <> ''
),
choices AS (
    SELECT map_kind, branch_code, min(new_code) AS new_code,
        nullif(regexp_extract(old_code, '^0*(\d+)(\.0)?$', 1), '') AS code
    FROM maps
    WHERE branch_code <> '99'
    GROUP BY ALL
),
recoded AS (
    SELECT seq_no, shippers.new_code AS new_shipper_code,
        coalesce(buyers.new_code, if(buyer_code = '0000', '00000', NULL)) AS new_buyer_code
    FROM trade_ledger
    LEFT JOIN choices AS shippers
        ON shippers.map_kind = 'shipper'
        AND shippers.branch_code = trade_ledger.branch_code
        AND shippers.code = nullif(regexp_extract(shipper_code, '^0*(\d+)(\.0)?$', 1), '')
    LEFT JOIN choices AS buyers
        ON buyers.map_kind = 'buyer'
        AND buyers.branch_code = trade_ledger.branch_code
        AND buyers.code = nullif(regexp_extract(buyer_code, '^0*(\d+)(\.0)?$', 1), '')
)
SELECT *, if(new_shipper_code IS NULL OR new_buyer_code IS NULL, 'error', 'success') AS status
FROM recoded
