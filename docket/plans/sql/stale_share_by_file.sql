-- Per arrived file: document lines, those with a stored key, those older than the stored document, and that share.
WITH d AS (
    SELECT file_name,
           CASE json_type(value, '$.id')
                WHEN 'VARCHAR' THEN json_extract_string(value, '$.id')
                WHEN 'BIGINT' THEN CAST(json_extract(value, '$.id') AS VARCHAR)
                WHEN 'UBIGINT' THEN CAST(json_extract(value, '$.id') AS VARCHAR) END AS id,
           CASE WHEN json_type(value, '$.ts') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(value, '$.ts') AS BIGINT) END AS ts
    FROM plane_lines
    WHERE json_valid(value) AND json_type(value) = 'OBJECT'
)
SELECT d.file_name,
       count(*) AS n_documents,
       count(s.id) AS n_stored_key,
       count(*) FILTER (WHERE d.ts < s.ts) AS n_stale,
       CASE WHEN count(s.id) > 0 THEN (count(*) FILTER (WHERE d.ts < s.ts)) / count(s.id) END AS stale_share
FROM d LEFT JOIN plane_docs s ON d.id = s.id
WHERE d.id IS NOT NULL
GROUP BY d.file_name
