-- The staff lines with the corrected file's buyer codes. (DuckDB)
WITH lines AS (
    SELECT folder, file_name, line_no,
        split_part(line_text, chr(9), 1) AS record_no,
        split_part(line_text, chr(9), 3) AS data_no,
        split_part(line_text, chr(9), 4) AS branch_code,
        split_part(line_text, chr(9), 5) AS staff_code,
        split_part(line_text, chr(9), 25) AS buyer_code
    FROM work_lines
),
fixes AS (
    FROM lines
    WHERE folder = 'staff_fix' AND '' NOT IN (data_no, branch_code, staff_code)
),
matched AS (
    SELECT staff.*, fixes.buyer_code AS fixed_code,
        CASE WHEN fixes.line_no IS NULL THEN 'unmatched'
             WHEN staff.branch_code IN ('21', '34', '35', '23', '22') THEN 'updated'
             ELSE 'other_branch' END AS status
    FROM lines AS staff
    LEFT JOIN fixes USING (data_no, branch_code, staff_code)
    WHERE staff.folder = 'staff'
)
SELECT file_name, line_no, record_no, data_no, branch_code, staff_code,
    if(status = 'updated', fixed_code, buyer_code) AS buyer_code, status
FROM matched
