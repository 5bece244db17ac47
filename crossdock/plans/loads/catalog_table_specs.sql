-- Each catalog column's kind, role, width and fixed-width start. (DuckDB)
WITH measured AS (
    SELECT *,
        row_number() OVER (PARTITION BY table_schema, table_name ORDER BY ordinal_position)
            AS place,
        CASE WHEN character_maximum_length IS NOT NULL THEN character_maximum_length
             WHEN data_type IN ('decimal', 'numeric')
                THEN coalesce(numeric_precision + numeric_scale, 0)
             WHEN data_type IN ('date', 'timestamp', 'datetime') THEN 10
             ELSE 0 END::BIGINT AS col_length
    FROM catalog_columns
)
SELECT table_schema, table_name, ordinal_position, column_name,
    CASE WHEN data_type IN ('integer', 'numeric') THEN data_type
         WHEN data_type = 'timestamp without time zone' THEN 'timestamp'
         ELSE 'text' END AS value_kind,
    CASE WHEN place = 1 AND (lower(column_name) = 'seq_no' OR contains(column_name, 'レコード'))
            THEN 'sequence'
         WHEN regexp_full_match(lower(column_name),
                '(insert|upd)_(user_id|job_id|pro_id|sys_date)|partition_flag') THEN 'audit'
         WHEN lower(column_name) = 'file_name' THEN 'file_name'
         ELSE 'data' END AS col_role,
    col_length,
    coalesce(numeric_scale, 0) AS col_scale,
    CASE WHEN place > 2 THEN 1 + coalesce(sum(col_length) FILTER (place > 2) OVER (
        PARTITION BY table_schema, table_name ORDER BY place
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) END::BIGINT AS start_pos
FROM measured
