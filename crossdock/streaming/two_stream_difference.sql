-- The old rows whose key is on no new row. (DuckDB)
SELECT seq_no, branch_code, slip_no, slip_line, amount
FROM trade_ledger AS o
ANTI JOIN trade_ledger_new AS n
    ON o.branch_code IS NOT DISTINCT FROM n.branch_code
    AND o.slip_no IS NOT DISTINCT FROM n.slip_no
    AND o.slip_line IS NOT DISTINCT FROM n.slip_line
