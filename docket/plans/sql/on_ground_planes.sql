-- Stored planes waiting on the ground.
SELECT id, secsToDep, speed, orig, dest FROM plane_docs WHERE secsToDep >= 0
