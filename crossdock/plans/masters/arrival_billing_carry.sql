-- The new arrival master's lines with the old one's billing intervals. (DuckDB)
WITH branches (branch_code, tag, place) AS (
    VALUES ('21', 'cho', 1), ('34', 'fun', 2), ('35', 'ich', 3), ('23', 'nak', 4), ('22', 'suz', 5)
),
lines AS (
    SELECT *, string_split(rtrim(line_text, chr(9)), chr(9)) AS c,
        coalesce((SELECT arg_min(branch_code, place) FROM branches
                  WHERE contains(lower(file_name), tag)), '99') AS branch_code
    FROM work_lines
    WHERE folder IN ('arrival_new', 'arrival_old') AND line_text <> chr(26)
)
SELECT n.file_name, n.line_no,
    o.line_no IS NOT NULL AS matched,
    coalesce(o.c[-1], '') AS billing_interval,
    n.line_text || chr(9) || coalesce(o.c[-1], '') AS line_text
FROM lines AS n
LEFT JOIN lines AS o
    ON o.folder = 'arrival_old' AND o.branch_code = n.branch_code AND o.c[3] = nullif(n.c[3], '')
WHERE n.folder = 'arrival_new'
