-- Delay summary per cleaned route over distinct flight records.
WITH rec AS (
    SELECT DISTINCT ON (id) id, delay,
           nullif(upper(regexp_replace(origin, '^\s+|\s+$', '', 'g')), '') AS origin,
           nullif(upper(regexp_replace(destination, '^\s+|\s+$', '', 'g')), '') AS destination
    FROM flight_delays
)
SELECT origin, destination, count(*) AS n_flights, count(*) FILTER (WHERE delay IS NULL) AS n_cancelled,
       avg(delay) AS avg_delay, max(delay) AS max_delay
FROM rec
WHERE origin IS NOT NULL AND destination IS NOT NULL
GROUP BY origin, destination
