-- Stored documents plus the earliest incoming report of each new key.
WITH new_rows AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts ASC NULLS LAST, bearing ASC NULLS FIRST,
        dest ASC NULLS FIRST, dist ASC NULLS FIRST, lat ASC NULLS FIRST, lon ASC NULLS FIRST,
        orig ASC NULLS FIRST, rtid ASC NULLS FIRST, secsToDep ASC NULLS FIRST, speed ASC NULLS FIRST) AS rn
    FROM plane_updates u
    WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM plane_docs d WHERE d.id = u.id)
)
SELECT id, bearing, dist, dest, lon, rtid::BIGINT AS rtid, ts, secsToDep::BIGINT AS secsToDep, lat, speed, orig FROM plane_docs
UNION ALL
SELECT id, bearing, dist, dest, lon, rtid, ts, secsToDep, lat, speed, orig FROM new_rows WHERE rn = 1
