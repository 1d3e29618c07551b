-- Counts around a full reload of the line files.
WITH d AS (
    SELECT DISTINCT CASE json_type(value, '$.id')
                WHEN 'VARCHAR' THEN json_extract_string(value, '$.id')
                WHEN 'BIGINT' THEN CAST(json_extract(value, '$.id') AS VARCHAR)
                WHEN 'UBIGINT' THEN CAST(json_extract(value, '$.id') AS VARCHAR) END AS id
    FROM plane_lines
    WHERE json_valid(value) AND json_type(value) = 'OBJECT'
)
SELECT 0::BIGINT AS count_before, (SELECT count(*) FROM d WHERE id IS NOT NULL) AS count_after,
       (SELECT count(*) FROM plane_lines) AS lines_read,
       (SELECT count(*) FROM plane_lines) - (SELECT count(*) FROM d WHERE id IS NOT NULL) AS lines_skipped
