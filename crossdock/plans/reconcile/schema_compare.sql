-- How each column differs between the two schemas. (DuckDB)
WITH firsts AS (
    SELECT table_schema, table_name, lower(column_name) AS column_name, ordinal_position, data_type,
        [character_maximum_length, numeric_precision, numeric_scale] AS sizes
    FROM catalog_columns
    QUALIFY ordinal_position
        = min(ordinal_position) OVER (PARTITION BY table_schema, table_name, lower(column_name))
)
SELECT table_name, column_name,
    CASE WHEN n.data_type IS NULL THEN 'old_only'
         WHEN o.data_type IS NULL THEN 'new_only'
         WHEN o.data_type <> n.data_type OR o.sizes IS DISTINCT FROM n.sizes THEN 'type_changed'
         WHEN o.ordinal_position <> n.ordinal_position THEN 'moved'
         ELSE 'same' END AS status,
    o.ordinal_position AS old_position,
    n.ordinal_position AS new_position,
    o.data_type AS old_type,
    n.data_type AS new_type
FROM (FROM firsts WHERE table_schema = 'stage') AS o
FULL JOIN (FROM firsts WHERE table_schema = 'trial') AS n USING (table_name, column_name)
