-- Per file: arrival, documents, integer ts range, late and seconds-based ts.
WITH v AS (
    SELECT file_name, arrived_at, CASE WHEN json_valid(value) THEN value END AS j FROM plane_lines
),
l AS (
    SELECT file_name, arrived_at, coalesce(json_type(j) = 'OBJECT', false) AS is_doc,
           CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(j, '$.ts') AS BIGINT) END AS ts
    FROM v
)
SELECT file_name, min(arrived_at) AS arrived_at, count(*) FILTER (WHERE is_doc) AS n_documents,
       min(ts) AS min_ts, max(ts) AS max_ts,
       count(*) FILTER (WHERE ts < epoch_ms(arrived_at) - 3600000) AS n_late,
       count(*) FILTER (WHERE ts < 100000000000) AS n_seconds_ts
FROM l GROUP BY file_name
