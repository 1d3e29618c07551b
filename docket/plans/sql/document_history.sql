WITH reports AS (
  SELECT 0 AS origin, id, ts, bearing, dest, dist, lat, lon, orig, CAST(rtid AS BIGINT) AS rtid, CAST(secsToDep AS BIGINT) AS secsToDep, speed FROM plane_docs
  UNION ALL
  SELECT 1, id, ts, bearing, dest, dist, lat, lon, orig, rtid, secsToDep, speed FROM plane_updates),
timed AS (SELECT *, CASE WHEN ts < 100000000000 THEN ts * 1000 ELSE ts END AS valid_from FROM reports WHERE id IS NOT NULL AND ts IS NOT NULL),
versions AS (
  SELECT * FROM timed QUALIFY row_number() OVER (
    PARTITION BY id, valid_from
    ORDER BY origin DESC, bearing DESC NULLS LAST, dest DESC NULLS LAST, dist DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST,
      orig DESC NULLS LAST, rtid DESC NULLS LAST, secsToDep DESC NULLS LAST, speed DESC NULLS LAST) = 1)
SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to,
  bearing, dist, dest, lon, rtid, secsToDep, lat, speed, orig
FROM versions
