-- Rows, nulls and different values in each column of the listed tables. (DuckDB)
WITH cells AS (
    SELECT 'live.trade_ledger' AS table_name, column_name, cell
    FROM (SELECT COLUMNS(* EXCLUDE (seq_no))::VARCHAR FROM trade_ledger)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'live.item_master' AS table_name, column_name, cell
    FROM (SELECT COLUMNS(* EXCLUDE (seq_no))::VARCHAR FROM item_master)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'live.item_xref' AS table_name, column_name, cell
    FROM (SELECT COLUMNS(* EXCLUDE (seq_no))::VARCHAR FROM item_xref)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name,
    count(*) AS row_count,
    count(*) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count
FROM cells
WHERE table_name IN (SELECT lower(line_text) FROM work_lines WHERE folder = 'table_list')
GROUP BY table_name, column_name
