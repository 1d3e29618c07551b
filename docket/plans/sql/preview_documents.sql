-- The five documents with the smallest ids in binary order.
SELECT id, bearing, dist, dest, lon, rtid, ts, secsToDep, lat, speed, orig
FROM plane_docs ORDER BY id LIMIT 5
