-- Stored documents whose key lies in ['10', '11') in binary string order.
SELECT id, bearing, dist, dest, lon, rtid, ts, secsToDep, lat, speed, orig
FROM plane_docs WHERE id >= '10' AND id < '11'
