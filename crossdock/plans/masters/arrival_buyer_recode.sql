-- The arrival master's lines with new buyer codes. (DuckDB)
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
    WHERE folder = 'arrival_new'
),
coded AS (
    SELECT lines.*, coalesce(new_code, if(c[6] = '0000', '00000', NULL)) AS buyer
    FROM lines
    LEFT JOIN maps
        ON map_kind = 'buyer'
        AND maps.branch_code = lines.branch_code
        AND nullif(regexp_extract(old_code, '^0*(\d+)(\.0)?$', 1), '')
            = nullif(regexp_extract(c[6], '^0*(\d+)(\.0)?$', 1), '')
)
SELECT file_name, line_no,
    if(buyer IS NULL, 'error', 'success') AS status,
    array_to_string(if(buyer IS NULL, c, c[:5] || [buyer] || c[7:]), chr(9)) AS line_text
FROM coded
