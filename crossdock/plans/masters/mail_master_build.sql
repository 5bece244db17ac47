-- The mail requests with their partner's kind and new code. (DuckDB)
WITH branches (branch_code, tag, place) AS (
    VALUES ('21', 'cho', 1), ('34', 'fun', 2), ('35', 'ich', 3), ('23', 'nak', 4), ('22', 'suz', 5)
),
maps AS (
    SELECT *,
        coalesce((SELECT arg_min(branch_code, place) FROM branches
                  WHERE contains(lower(file_name), tag)), '99') AS branch_code
    FROM code_maps
    WHERE old_code <> '' AND new_code <> ''
),
lines AS (
    SELECT *, string_split(line_text, chr(9)) AS c,
        coalesce((SELECT arg_min(branch_code, place) FROM branches
                  WHERE contains(lower(file_name), tag)), '99') AS branch_code
    FROM work_lines
    WHERE folder = 'mail'
),
requests AS (
    SELECT *,
        CASE WHEN c[2] IN ('売買仕切書', '売立通知書') THEN 'D1'
             WHEN c[2] IN ('御買上明細書', '御買上データ') THEN 'D2'
             ELSE '' END AS data_no,
        CASE WHEN c[3] = 'PDFファイル' OR c[2] = '売立通知書' THEN ['1', '']
             WHEN c[3] = 'CSVファイル' THEN ['', '1'] END AS flags
    FROM lines
)
SELECT requests.file_name, requests.line_no, requests.branch_code, data_no,
    coalesce(new_code, c[4], '') AS partner_code,
    coalesce(c[5], '') AS mail_address,
    flags[1] AS pdf_flag,
    flags[2] AS csv_flag,
    coalesce(c[6], '') AS desk,
    coalesce(c[8], '') AS copy_address
FROM requests
LEFT JOIN maps
    ON map_kind = CASE data_no WHEN 'D1' THEN 'shipper' WHEN 'D2' THEN 'buyer' END
    AND maps.branch_code = requests.branch_code
    AND old_code = c[4]
