-- Newest report per plane over stored documents and incoming reports.
WITH r AS (
    SELECT id, ts, lat, lon, speed, dest, bearing, dist, orig, rtid::BIGINT AS rtid, secsToDep::BIGINT AS secsToDep, 0 AS src
    FROM plane_docs
    UNION ALL
    SELECT id, ts, lat, lon, speed, dest, bearing, dist, orig, rtid, secsToDep, 1 AS src
    FROM plane_updates WHERE id IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC NULLS LAST, src DESC,
        bearing DESC NULLS LAST, dest DESC NULLS LAST, dist DESC NULLS LAST, lat DESC NULLS LAST,
        lon DESC NULLS LAST, orig DESC NULLS LAST, rtid DESC NULLS LAST, secsToDep DESC NULLS LAST,
        speed DESC NULLS LAST) AS rn
    FROM r
)
SELECT id, ts, lat, lon, speed, dest, CASE WHEN src = 1 THEN 'incoming' ELSE 'stored' END AS source
FROM ranked WHERE rn = 1
