-- Every pair of equal rows, and every row without an equal. (DuckDB)
SELECT
    CASE WHEN n.seq_no IS NULL THEN 'old' WHEN o.seq_no IS NULL THEN 'new' ELSE 'same' END
        AS status,
    o.seq_no AS old_seq_no,
    n.seq_no AS new_seq_no,
    coalesce(o.branch_code, n.branch_code) AS branch_code,
    coalesce(o.trade_date, n.trade_date) AS trade_date,
    coalesce(o.pay_year, n.pay_year) AS pay_year,
    coalesce(o.pay_month, n.pay_month) AS pay_month,
    coalesce(o.slip_no, n.slip_no) AS slip_no,
    coalesce(o.slip_line, n.slip_line) AS slip_line,
    coalesce(o.shipper_code, n.shipper_code) AS shipper_code,
    coalesce(o.buyer_code, n.buyer_code) AS buyer_code,
    coalesce(o.item_code, n.item_code) AS item_code,
    coalesce(o.quantity, n.quantity) AS quantity,
    coalesce(o.unit_price, n.unit_price) AS unit_price,
    coalesce(o.amount, n.amount) AS amount,
    coalesce(o.item_name, n.item_name) AS item_name,
    coalesce(o.note, n.note) AS note
FROM trade_ledger AS o
FULL JOIN trade_ledger_new AS n
    ON o.branch_code IS NOT DISTINCT FROM n.branch_code
    AND o.trade_date IS NOT DISTINCT FROM n.trade_date
    AND o.pay_year IS NOT DISTINCT FROM n.pay_year
    AND o.pay_month IS NOT DISTINCT FROM n.pay_month
    AND o.slip_no IS NOT DISTINCT FROM n.slip_no
    AND o.slip_line IS NOT DISTINCT FROM n.slip_line
    AND o.shipper_code IS NOT DISTINCT FROM n.shipper_code
    AND o.buyer_code IS NOT DISTINCT FROM n.buyer_code
    AND o.item_code IS NOT DISTINCT FROM n.item_code
    AND o.quantity IS NOT DISTINCT FROM n.quantity
    AND o.unit_price IS NOT DISTINCT FROM n.unit_price
    AND o.amount IS NOT DISTINCT FROM n.amount
    AND o.item_name IS NOT DISTINCT FROM n.item_name
    AND o.note IS NOT DISTINCT FROM n.note
