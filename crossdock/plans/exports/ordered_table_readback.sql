-- Each row's position by sequence number, and the gap before it. (DuckDB)
SELECT seq_no,
    row_number() OVER by_number AS row_pos,
    coalesce(seq_no - lag(seq_no) OVER by_number - 1, 0) AS gap_before,
    slip_no,
    slip_line
FROM trade_ledger_new
WINDOW by_number AS (ORDER BY seq_no)
