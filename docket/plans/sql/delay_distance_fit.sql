-- Least-squares line of delay against distance per cleaned origin.
WITH rec AS (
    SELECT DISTINCT ON (id) id, delay, distance,
           nullif(upper(regexp_replace(origin, '^\s+|\s+$', '', 'g')), '') AS origin
    FROM flight_delays
)
SELECT origin, count(*) AS n_flights,
       regr_intercept(delay::DOUBLE, distance::DOUBLE) AS intercept,
       regr_slope(delay::DOUBLE, distance::DOUBLE) AS slope
FROM rec
WHERE origin IS NOT NULL AND delay IS NOT NULL AND distance IS NOT NULL
GROUP BY origin
HAVING min(distance) < max(distance)
