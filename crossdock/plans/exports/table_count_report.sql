-- The number of rows in each table. (DuckDB)
WITH counts (table_name, row_count) AS (
    SELECT 'catalog_columns', count(*) FROM catalog_columns
    UNION ALL SELECT 'code_maps', count(*) FROM code_maps
    UNION ALL SELECT 'host_lines', count(*) FROM host_lines
    UNION ALL SELECT 'item_master', count(*) FROM item_master
    UNION ALL SELECT 'item_xref', count(*) FROM item_xref
    UNION ALL SELECT 'job_manifest', count(*) FROM job_manifest
    UNION ALL SELECT 'place_rules', count(*) FROM place_rules
    UNION ALL SELECT 'sheet_cells', count(*) FROM sheet_cells
    UNION ALL SELECT 'trade_ledger', count(*) FROM trade_ledger
    UNION ALL SELECT 'trade_ledger_new', count(*) FROM trade_ledger_new
    UNION ALL SELECT 'work_lines', count(*) FROM work_lines
    UNION ALL SELECT 'workbook_files', count(*) FROM workbook_files
)
SELECT *, 'select count(1) from ' || table_name || ' ; -- ' || row_count AS report_line
FROM counts
