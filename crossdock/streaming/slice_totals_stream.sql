-- The ledger's totals per branch and monthly flag. (DuckDB)
SELECT branch_code,
    CASE WHEN trade_date BETWEEN 20000101 AND 20991231
        THEN 'TKU0' || substr(trade_date::VARCHAR, 3, 4) END AS month_flag,
    count(*) AS row_count,
    coalesce(sum(amount), 0)::DECIMAL(28, 0) AS amount,
    max(insert_sys_date) AS last_posted
FROM trade_ledger
GROUP BY ALL
