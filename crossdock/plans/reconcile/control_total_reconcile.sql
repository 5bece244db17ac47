-- Both tables' totals per branch and payment month. (DuckDB)
WITH sides AS (
    SELECT 'old' AS side, * FROM trade_ledger
    UNION ALL
    SELECT 'new' AS side, * FROM trade_ledger_new
),
totals AS (
    SELECT branch_code, pay_year, pay_month,
        count(*) FILTER (side = 'old') AS old_rows,
        count(*) FILTER (side = 'new') AS new_rows,
        coalesce(sum(quantity) FILTER (side = 'old'), 0)::DECIMAL(28, 2) AS old_quantity,
        coalesce(sum(quantity) FILTER (side = 'new'), 0)::DECIMAL(28, 2) AS new_quantity,
        coalesce(sum(amount) FILTER (side = 'old'), 0)::DECIMAL(28, 0) AS old_amount,
        coalesce(sum(amount) FILTER (side = 'new'), 0)::DECIMAL(28, 0) AS new_amount
    FROM sides
    GROUP BY branch_code, pay_year, pay_month
)
SELECT *,
    old_rows = new_rows AND old_quantity = new_quantity AND old_amount = new_amount AS balanced
FROM totals
