-- The contents that don't occur equally often in the two tables. (DuckDB)
WITH sides AS (
    SELECT 'old' AS side, * FROM trade_ledger
    UNION ALL
    SELECT 'new' AS side, * FROM trade_ledger_new
)
SELECT
    branch_code, trade_date, pay_year, pay_month, slip_no, slip_line, shipper_code, buyer_code,
    item_code, quantity, unit_price, amount, item_name, note,
    count(*) FILTER (side = 'old') AS old_count,
    count(*) FILTER (side = 'new') AS new_count,
    CASE WHEN new_count = 0 THEN 'lost' WHEN old_count = 0 THEN 'added' ELSE 'count_differs' END
        AS status
FROM sides
GROUP BY
    branch_code, trade_date, pay_year, pay_month, slip_no, slip_line, shipper_code, buyer_code,
    item_code, quantity, unit_price, amount, item_name, note
HAVING old_count <> new_count
