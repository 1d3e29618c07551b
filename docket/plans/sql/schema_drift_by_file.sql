-- Per file and top-level field, the sorted JSON kinds of its values and the lines holding it.
WITH o AS (
    SELECT file_name, value FROM plane_lines WHERE json_valid(value) AND json_type(value) = 'OBJECT'
),
f AS (
    SELECT file_name, k.key AS field,
           CASE json_type(value, '$."' || replace(k.key, '"', '\"') || '"')
                WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'number'
                WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' END AS kind
    FROM o, unnest(json_keys(value)) AS k(key)
)
SELECT file_name, field, list_sort(list(DISTINCT kind)) AS kinds, count(*) AS n_lines
FROM f GROUP BY file_name, field
