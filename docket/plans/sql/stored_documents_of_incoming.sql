-- Stored documents whose key occurs among the incoming reports.
SELECT id, bearing, dist, dest, lon, rtid::BIGINT AS rtid, ts, secsToDep::BIGINT AS secsToDep, lat, speed, orig
FROM plane_docs WHERE id IN (SELECT id FROM plane_updates WHERE id IS NOT NULL)
