-- The lines that refer to buyers, with wrongly issued codes repaired. (DuckDB)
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
    WHERE folder = 'buyer_ref'
),
corrections AS (
    SELECT branch_code, faulty.new_code AS wrong_code, fixed.new_code AS right_code
    FROM maps AS faulty JOIN maps AS fixed USING (branch_code, old_code)
    WHERE faulty.map_kind = 'buyer' AND fixed.map_kind = 'buyer_fix'
)
SELECT file_name, line_no,
    right_code IS NOT NULL
        AND (len(c) = 2 OR contains(c[3], 'm04') OR contains(c[3], 'm27')) AS corrected,
    array_to_string(if(corrected, c[:1] || [right_code] || c[3:], c), chr(9)) AS line_text
FROM lines
LEFT JOIN corrections ON corrections.branch_code = lines.branch_code AND wrong_code = c[2]
