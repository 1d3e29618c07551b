-- Per key, the exact text of the first document line with that key in line order.
WITH d AS (
    SELECT line_id, arrived_at, file_name, line_no, value,
           CASE json_type(value, '$.id')
                WHEN 'VARCHAR' THEN json_extract_string(value, '$.id')
                WHEN 'BIGINT' THEN CAST(json_extract(value, '$.id') AS VARCHAR)
                WHEN 'UBIGINT' THEN CAST(json_extract(value, '$.id') AS VARCHAR) END AS id
    FROM plane_lines
    WHERE json_valid(value) AND json_type(value) = 'OBJECT'
)
SELECT id, first(value ORDER BY arrived_at, file_name, line_no) AS doc
FROM d WHERE id IS NOT NULL GROUP BY id
