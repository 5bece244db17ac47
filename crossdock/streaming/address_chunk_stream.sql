-- The address lines in pieces of 14 characters. (DuckDB)
WITH cut AS (
    SELECT *, [substr(line_text, i + 1, 14) FOR i IN range(0, length(line_text), 14)] AS pieces
    FROM work_lines
    WHERE folder = 'address'
)
SELECT file_name, line_no,
    coalesce(array_to_string(pieces, ','), '') AS chunked_text,
    len(pieces)::INTEGER AS piece_count
FROM cut
