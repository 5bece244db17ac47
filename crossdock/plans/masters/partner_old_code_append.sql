-- The account and fax lines with their partner's old codes. (DuckDB)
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
    SELECT *, string_split(rtrim(line_text, chr(9)), chr(9)) AS c,
        coalesce((SELECT arg_min(branch_code, place) FROM branches
                  WHERE contains(lower(file_name), tag)), '99') AS branch_code
    FROM work_lines
    WHERE folder IN ('account', 'fax')
),
coded AS (
    SELECT lines.*, if(c[-1] IN ('masnin', 'maskai'), coalesce(old_code, ''), NULL) AS old_code
    FROM lines
    LEFT JOIN maps
        ON map_kind = CASE c[-1] WHEN 'masnin' THEN 'shipper' WHEN 'maskai' THEN 'buyer' END
        AND maps.branch_code = lines.branch_code
        AND new_code = c[5]
)
SELECT folder, file_name, line_no, old_code,
    line_text || coalesce(chr(9) || old_code, '') AS line_text
FROM coded
