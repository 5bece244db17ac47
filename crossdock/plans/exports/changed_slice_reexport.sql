-- The rows lost and added in each branch and year. (DuckDB)
WITH sides AS (
    SELECT 'old' AS side, * FROM trade_ledger
    UNION ALL
    SELECT 'new' AS side, * FROM trade_ledger_new
),
contents AS (
    SELECT branch_code, year::INTEGER AS trade_year,
        count(*) FILTER (side = 'old') AS old_count,
        count(*) FILTER (side = 'new') AS new_count
    FROM sides
    JOIN range(2022, 2026) AS years (year)
        ON trade_date BETWEEN year * 10000 + 101 AND year * 10000 + 1231
    WHERE branch_code IN ('21', '34', '35', '23', '22')
    GROUP BY year,
        branch_code, trade_date, pay_year, pay_month, slip_no, slip_line, shipper_code,
        buyer_code, item_code, quantity, unit_price, amount, item_name, note
)
SELECT branch_code, trade_year,
    sum(old_count)::BIGINT AS old_rows,
    sum(new_count)::BIGINT AS new_rows,
    sum(greatest(old_count - new_count, 0))::BIGINT AS lost_rows,
    sum(greatest(new_count - old_count, 0))::BIGINT AS added_rows,
    bool_or(old_count <> new_count) AS exported
FROM contents
GROUP BY branch_code, trade_year
