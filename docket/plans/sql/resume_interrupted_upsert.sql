-- An upsert run once: stored documents with each incoming key replaced by, or added as, its latest report.
WITH w AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC NULLS LAST, bearing DESC NULLS LAST,
        dest DESC NULLS LAST, dist DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST,
        orig DESC NULLS LAST, rtid DESC NULLS LAST, secsToDep DESC NULLS LAST, speed DESC NULLS LAST) AS rn
    FROM plane_updates WHERE id IS NOT NULL
)
SELECT id, bearing, dist, dest, lon, rtid::BIGINT AS rtid, ts, secsToDep::BIGINT AS secsToDep, lat, speed, orig
FROM plane_docs d WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.id = d.id)
UNION ALL
SELECT id, bearing, dist, dest, lon, rtid, ts, secsToDep, lat, speed, orig FROM w WHERE rn = 1
