WITH reports AS (
    SELECT id, CASE WHEN ts < 100000000000 THEN ts * 1000 ELSE ts END AS t, lat, lon
    FROM (SELECT id, ts, lat, lon FROM plane_docs UNION ALL SELECT id, ts, lat, lon FROM plane_updates)
    WHERE id IS NOT NULL AND ts IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), points AS (
    SELECT id, t, min({'lat': lat, 'lon': lon}) AS p FROM reports GROUP BY id, t
), steps AS (
    SELECT id, t, p, lag(t) OVER w AS t0, lag(p) OVER w AS p0 FROM points WINDOW w AS (PARTITION BY id ORDER BY t)
)
SELECT id, count(*) AS n_points, min(t) AS start_ts, max(t) AS end_ts,
       coalesce(sum(2 * 6371.0088 * asin(least(1, sqrt(
           sin(radians(p.lat - p0.lat) / 2) ** 2
           + cos(radians(p.lat)) * cos(radians(p0.lat)) * sin(radians(p.lon - p0.lon) / 2) ** 2)))) FILTER (p0 IS NOT NULL), 0) AS track_km,
       max(t - t0) AS max_gap_ms
FROM steps GROUP BY id
