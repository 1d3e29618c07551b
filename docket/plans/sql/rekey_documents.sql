-- Stored documents under the key 'fleet-' followed by the old key.
SELECT 'fleet-' || id AS id, bearing, dist, dest, lon, rtid, ts, secsToDep, lat, speed, orig
FROM plane_docs
