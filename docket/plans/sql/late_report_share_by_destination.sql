-- Per destination, reports with an integer ts, those more than an hour before arrival, and their share.
WITH v AS (
    SELECT arrived_at, CASE WHEN json_valid(value) THEN value END AS j FROM plane_lines
),
r AS (
    SELECT arrived_at,
           CASE WHEN json_type(j, '$.dest') = 'VARCHAR' THEN json_extract_string(j, '$.dest') END AS dest,
           TRY_CAST(json_extract(j, '$.ts') AS BIGINT) AS ts
    FROM v
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT')
)
SELECT dest, count(*) AS n_reports, count(*) FILTER (WHERE ts < epoch_ms(arrived_at) - 3600000) AS n_late,
       count(*) FILTER (WHERE ts < epoch_ms(arrived_at) - 3600000) / count(*) AS late_share
FROM r WHERE ts IS NOT NULL GROUP BY dest
