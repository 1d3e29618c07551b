-- Template 1 copied under the keys 1000001 to 1001000.
SELECT CAST(r.range AS VARCHAR) AS id, t.bearing, t.dist, t.dest, t.lon, t.rtid, t.ts, t.secsToDep, t.lat, t.speed, t.orig
FROM range(1000001, 1001001) r JOIN plane_templates t ON t.template_id = 1
