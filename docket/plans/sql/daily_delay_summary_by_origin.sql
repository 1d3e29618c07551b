-- Daily delay summary per cleaned origin over distinct flight records.
WITH rec AS (
    SELECT DISTINCT ON (id) id, date, delay,
           nullif(upper(regexp_replace(origin, '^\s+|\s+$', '', 'g')), '') AS origin
    FROM flight_delays
)
SELECT date, origin, count(*) AS n_flights, count(*) FILTER (WHERE delay IS NULL) AS n_cancelled,
       avg(delay) AS avg_delay
FROM rec
WHERE origin IS NOT NULL
GROUP BY date, origin
