WITH reports AS (
  SELECT id, bearing, dist, dest, lon, rtid, ts, secsToDep, lat, speed, orig FROM plane_docs
  UNION ALL
  SELECT id, bearing, dist, dest, lon, rtid, ts, secsToDep, lat, speed, orig FROM plane_updates)
SELECT * FROM reports
WHERE lat BETWEEN 35 AND 60 AND (lon BETWEEN 170 AND 180 OR lon BETWEEN -180 AND -150)
  AND CASE WHEN ts < 100000000000 THEN ts * 1000 ELSE ts END >= 1778025600000
  AND CASE WHEN ts < 100000000000 THEN ts * 1000 ELSE ts END < 1778198400000
