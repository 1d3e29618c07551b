WITH reports AS (
    SELECT DISTINCT id, CASE WHEN ts < 100000000000 THEN ts * 1000 ELSE ts END AS t, lat, lon
    FROM (SELECT id, ts, lat, lon FROM plane_docs UNION ALL SELECT id, ts, lat, lon FROM plane_updates)
    WHERE id IS NOT NULL AND ts IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), near AS (
    SELECT a.id AS id_a, b.id AS id_b, least(a.t, b.t) AS t,
           2 * 6371.0088 * asin(least(1, sqrt(
               sin(radians(a.lat - b.lat) / 2) ** 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon - b.lon) / 2) ** 2))) AS km
    FROM reports a JOIN reports b ON a.id < b.id AND b.t BETWEEN a.t - 300000 AND a.t + 300000
)
SELECT id_a, id_b, min(km) AS min_km, min(t) AS first_ts FROM near WHERE km <= 50 GROUP BY id_a, id_b
