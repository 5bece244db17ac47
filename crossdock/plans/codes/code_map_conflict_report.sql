-- The codes that a map splits, repeats or merges. (DuckDB)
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
pairs AS (
    SELECT map_kind, branch_code, new_code,
        coalesce(nullif(regexp_extract(old_code, '^0*(\d+)(\.0)?$', 1), ''), old_code) AS old_value
    FROM maps
)
SELECT map_kind, branch_code, if(count(DISTINCT new_code) > 1, 'split', 'repeated') AS issue,
    old_value AS code, count(DISTINCT new_code) AS partner_count, count(*) AS line_count
FROM pairs
GROUP BY map_kind, branch_code, old_value
HAVING count(*) > 1
UNION ALL
SELECT map_kind, branch_code, 'merged', new_code, count(DISTINCT old_value), count(*)
FROM pairs
GROUP BY map_kind, branch_code, new_code
HAVING count(DISTINCT old_value) > 1
