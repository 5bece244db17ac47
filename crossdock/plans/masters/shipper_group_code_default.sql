-- The shipper lines with their own code in place of the placeholder group. (DuckDB)
WITH lines AS (
    SELECT file_name, line_no, string_split(rtrim(line_text, chr(9)), chr(9)) AS c,
        c[51] IS NOT DISTINCT FROM '9999999' AS replaced,
        if(replaced, c[:50] || [c[6]] || c[52:], c) AS result
    FROM work_lines
    WHERE folder = 'shipper'
)
SELECT file_name, line_no, replaced,
    coalesce(result[51], '') AS group_code,
    array_to_string(result, chr(9)) AS line_text
FROM lines
