-- The ledger's backup files per branch, and one file for each item table. (DuckDB)
WITH branches (branch_code, tag, place) AS (
    VALUES ('21', 'cho', 1), ('34', 'fun', 2), ('35', 'ich', 3), ('23', 'nak', 4), ('22', 'suz', 5)
)
SELECT 'RENBAK' || upper(tag) || '_TRADE_LEDGER.txt' AS file_name,
    array_to_string(list_transform([
        branch_code, trade_date::VARCHAR, pay_year::VARCHAR, pay_month::VARCHAR,
        slip_no::VARCHAR, slip_line::VARCHAR, shipper_code, buyer_code, item_code,
        quantity::VARCHAR, unit_price::VARCHAR, amount::VARCHAR, item_name, note,
        insert_user_id, insert_job_id, insert_pro_id,
        regexp_replace(insert_sys_date::VARCHAR, '(:\d\d)$', '\1.0'), upd_user_id, upd_job_id,
        upd_pro_id, regexp_replace(upd_sys_date::VARCHAR, '(:\d\d)$', '\1.0'), 'TRADE_LEDGER'
    ], lambda v: coalesce(v, 'null')), '|') AS line_text
FROM trade_ledger JOIN branches USING (branch_code)
UNION ALL
SELECT 'RENDAYALL_ITEM_MASTER.txt',
    array_to_string(list_transform([
        record_id, data_no, code1::VARCHAR, code2::VARCHAR, class_code, item_name, item_kana,
        branch_flags, unit_weight::VARCHAR, insert_user_id,
        regexp_replace(upd_sys_date::VARCHAR, '(:\d\d)$', '\1.0'), 'ITEM_MASTER'
    ], lambda v: coalesce(v, 'null')), '|') AS line_text
FROM item_master
UNION ALL
SELECT 'RENDAYALL_ITEM_XREF.txt',
    array_to_string(list_transform([
        code1::VARCHAR, code2::VARCHAR, item_name, code_21::VARCHAR, code_34::VARCHAR,
        code_35::VARCHAR, code_23::VARCHAR, code_22::VARCHAR
    ], lambda v: coalesce(v, 'null')), '|') AS line_text
FROM item_xref
