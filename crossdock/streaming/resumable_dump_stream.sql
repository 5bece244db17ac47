-- The dump lines with the schema and table that their file names. (DuckDB)
SELECT folder, file_name, line_no,
    lower(regexp_extract(file_name, '^([^_]*)_([^_.]*)', 1)) AS target_schema,
    lower(regexp_extract(file_name, '^([^_]*)_([^_.]*)', 2)) AS target_table,
    line_text
FROM work_lines
WHERE folder IN ('tsv_dump', 'bar_dump') AND contains(file_name, '_')
