-- The company-wide item of each ledger row, where there is exactly one. (DuckDB)
WITH offers AS (
    SELECT DISTINCT code1, code2, right(branch, 2) AS branch_code, code::VARCHAR AS code
    FROM item_xref
    UNPIVOT (code FOR branch IN (code_21, code_34, code_35, code_23, code_22))
    WHERE code1 IS NOT NULL AND code2 IS NOT NULL AND code <> 0
)
SELECT seq_no,
    CASE count(code) WHEN 0 THEN 'unmapped' WHEN 1 THEN 'mapped' ELSE 'ambiguous' END AS status,
    count(code) AS candidate_count,
    if(count(code) = 1, any_value(code1), NULL) AS code1,
    if(count(code) = 1, any_value(code2), NULL) AS code2
FROM trade_ledger
LEFT JOIN offers
    ON offers.branch_code = trade_ledger.branch_code
    AND code = nullif(regexp_extract(item_code, '^0*(\d+)(\.0)?$', 1), '')
GROUP BY seq_no
