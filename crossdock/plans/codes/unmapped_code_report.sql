-- The ledger's codes that no map covers. (DuckDB)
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
used AS (
    SELECT *, nullif(regexp_extract(raw_code, '^0*(\d+)(\.0)?$', 1), '') AS plain
    FROM (
        SELECT 'shipper' AS map_kind, branch_code, shipper_code AS raw_code, amount
        FROM trade_ledger
        UNION ALL
        SELECT 'buyer', branch_code, buyer_code, amount FROM trade_ledger
    )
    SEMI JOIN branches USING (branch_code)
)
SELECT map_kind, branch_code, coalesce(plain, raw_code) AS code,
    count(*) AS row_count, coalesce(sum(amount), 0)::DECIMAL(28, 0) AS amount
FROM used
ANTI JOIN maps
    ON maps.map_kind = used.map_kind
    AND maps.branch_code = used.branch_code
    AND nullif(regexp_extract(old_code, '^0*(\d+)(\.0)?$', 1), '') = plain
WHERE raw_code <> '' AND plain IS DISTINCT FROM '0'
GROUP BY ALL
