-- Keys repeated in the incoming batch whose rows are not all identical.
WITH rows AS (
    SELECT id, bearing, dest, dist, lat, lon, orig, rtid, secsToDep, speed, ts, count(*) AS n
    FROM plane_updates WHERE id IS NOT NULL
    GROUP BY ALL
)
SELECT id, sum(n)::BIGINT AS n_rows, count(*) AS n_distinct, count(DISTINCT ts) AS n_ts
FROM rows GROUP BY id HAVING count(*) > 1
