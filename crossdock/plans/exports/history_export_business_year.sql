-- Each history row's December-to-November file and its exported line. (DuckDB)
WITH branches (branch_code, tag, place) AS (
    VALUES ('21', 'cho', 1), ('34', 'fun', 2), ('35', 'ich', 3), ('23', 'nak', 4), ('22', 'suz', 5)
)
SELECT
    if(year = 2025, 'RENWOR' || upper(tag), 'WOR' || upper(tag) || year % 100)
        || '_TRADE_LEDGER.txt' AS file_name,
    seq_no,
    array_to_string(list_transform([
        branch_code, trade_date::VARCHAR, pay_year::VARCHAR, pay_month::VARCHAR,
        slip_no::VARCHAR, slip_line::VARCHAR, shipper_code, buyer_code, item_code,
        quantity::VARCHAR, unit_price::VARCHAR, amount::VARCHAR, item_name, note,
        insert_user_id, insert_job_id, insert_pro_id,
        regexp_replace(insert_sys_date::VARCHAR, '(:\d\d)$', '\1.0'), upd_user_id, upd_job_id,
        upd_pro_id, regexp_replace(upd_sys_date::VARCHAR, '(:\d\d)$', '\1.0'), 'TRADE_LEDGER'
    ], lambda v: coalesce(v, 'null')), '|') AS line_text
FROM trade_ledger
JOIN branches USING (branch_code)
JOIN range(2022, 2026) AS years (year)
    ON pay_year::BIGINT * 100 + pay_month BETWEEN (year - 1) * 100 + 12 AND year * 100 + 11
