-- The mail master rows that lead back to no request. (DuckDB)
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
sheet_rows AS (
    SELECT workbook, sheet, row_no,
        coalesce(max(cell_text) FILTER (col_letters = 'A'), '') AS a,
        coalesce(max(cell_text) FILTER (col_letters = 'D'), '') AS d,
        coalesce(max(cell_text) FILTER (col_letters = 'E'), '') AS e,
        coalesce(max(cell_text) FILTER (col_letters = 'F'), '') AS f
    FROM sheet_cells
    GROUP BY workbook, sheet, row_no
)
SELECT workbook, sheet, row_no, d AS data_no, e AS new_code, old_code, f AS mail_address
FROM sheet_rows AS checked
JOIN branches ON tag = sheet
LEFT JOIN maps
    ON map_kind = if(d = 'D1', 'shipper', 'buyer')
    AND maps.branch_code = branches.branch_code
    AND maps.new_code = e
WHERE row_no >= 12 AND d IN ('D1', 'D2') AND NOT EXISTS (
    FROM sheet_rows AS listed
    WHERE listed.sheet = '一覧表' AND listed.row_no >= 3
        AND listed.a = checked.sheet AND listed.d = old_code
)
