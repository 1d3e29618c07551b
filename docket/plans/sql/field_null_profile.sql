-- How often each incoming field is null.
WITH c AS (
    SELECT count(*) AS n_rows,
           count(*) FILTER (WHERE id IS NULL) AS id, count(*) FILTER (WHERE bearing IS NULL) AS bearing,
           count(*) FILTER (WHERE dest IS NULL) AS dest, count(*) FILTER (WHERE dist IS NULL) AS dist,
           count(*) FILTER (WHERE lat IS NULL) AS lat, count(*) FILTER (WHERE lon IS NULL) AS lon,
           count(*) FILTER (WHERE orig IS NULL) AS orig, count(*) FILTER (WHERE rtid IS NULL) AS rtid,
           count(*) FILTER (WHERE secsToDep IS NULL) AS secsToDep, count(*) FILTER (WHERE speed IS NULL) AS speed,
           count(*) FILTER (WHERE ts IS NULL) AS ts
    FROM plane_updates
)
SELECT field, n_null, n_rows, n_null / n_rows AS null_share
FROM (UNPIVOT c ON id, bearing, dest, dist, lat, lon, orig, rtid, secsToDep, speed, ts INTO NAME field VALUE n_null)
