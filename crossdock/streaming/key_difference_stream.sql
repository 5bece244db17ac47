-- The new lines whose key is on no old line. (DuckDB)
WITH keyed AS (
    SELECT *, [split_part(line_text, chr(9), i) FOR i IN [2, 3, 4]] AS line_key FROM work_lines
)
SELECT file_name, line_no, line_text
FROM (FROM keyed WHERE folder = 'arrival_new')
ANTI JOIN (FROM keyed WHERE folder = 'arrival_old') USING (line_key)
