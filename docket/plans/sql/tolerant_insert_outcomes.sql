-- Every incoming row with its error-tolerant insert outcome.
WITH r AS (
    SELECT u.*, EXISTS (SELECT 1 FROM plane_docs d WHERE d.id = u.id) AS stored,
           row_number() OVER (PARTITION BY id ORDER BY ts ASC NULLS LAST, bearing ASC NULLS FIRST,
               dest ASC NULLS FIRST, dist ASC NULLS FIRST, lat ASC NULLS FIRST, lon ASC NULLS FIRST,
               orig ASC NULLS FIRST, rtid ASC NULLS FIRST, secsToDep ASC NULLS FIRST, speed ASC NULLS FIRST) AS rn
    FROM plane_updates u
)
SELECT id, bearing, dist, dest, lon, rtid, ts, secsToDep, lat, speed, orig,
       CASE WHEN id IS NULL THEN 'missing_id' WHEN stored THEN 'conflict'
            WHEN rn = 1 THEN 'inserted' ELSE 'duplicate' END AS outcome
FROM r
