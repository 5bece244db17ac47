-- The values that differ on each slip line. (DuckDB)
WITH sides AS (
    SELECT 'old' AS side, * FROM trade_ledger
    UNION ALL
    SELECT 'new' AS side, * FROM trade_ledger_new
),
firsts AS (
    SELECT side, slip_no, slip_line,
        branch_code, trade_date::VARCHAR AS trade_date, pay_year::VARCHAR AS pay_year,
        pay_month::VARCHAR AS pay_month, shipper_code, buyer_code, item_code,
        quantity::VARCHAR AS quantity, unit_price::VARCHAR AS unit_price,
        amount::VARCHAR AS amount, item_name, note
    FROM sides
    QUALIFY seq_no = min(seq_no) OVER (PARTITION BY side, slip_no, slip_line)
),
cells AS (
    FROM firsts
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (side, slip_no, slip_line))))
)
SELECT slip_no, slip_line, column_name, o.cell AS old_value, n.cell AS new_value
FROM cells AS o JOIN cells AS n USING (slip_no, slip_line, column_name)
WHERE o.side = 'old' AND n.side = 'new' AND o.cell IS DISTINCT FROM n.cell
