-- Per key after an upsert: added, replaced (with the number of changed fields) or unchanged.
WITH w AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC NULLS LAST, bearing DESC NULLS LAST,
        dest DESC NULLS LAST, dist DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST,
        orig DESC NULLS LAST, rtid DESC NULLS LAST, secsToDep DESC NULLS LAST, speed DESC NULLS LAST) AS rn
    FROM plane_updates WHERE id IS NOT NULL
),
win AS (SELECT * FROM w WHERE rn = 1)
SELECT coalesce(win.id, d.id) AS id,
       CASE WHEN d.id IS NULL THEN 'added' WHEN win.id IS NULL THEN 'unchanged' ELSE 'replaced' END AS change,
       CASE WHEN d.id IS NOT NULL AND win.id IS NOT NULL THEN
           CAST((d.bearing IS DISTINCT FROM win.bearing) AS INTEGER) + CAST((d.dist IS DISTINCT FROM win.dist) AS INTEGER)
           + CAST((d.dest IS DISTINCT FROM win.dest) AS INTEGER) + CAST((d.lon IS DISTINCT FROM win.lon) AS INTEGER)
           + CAST((d.rtid::BIGINT IS DISTINCT FROM win.rtid) AS INTEGER) + CAST((d.ts IS DISTINCT FROM win.ts) AS INTEGER)
           + CAST((d.secsToDep::BIGINT IS DISTINCT FROM win.secsToDep) AS INTEGER) + CAST((d.lat IS DISTINCT FROM win.lat) AS INTEGER)
           + CAST((d.speed IS DISTINCT FROM win.speed) AS INTEGER) + CAST((d.orig IS DISTINCT FROM win.orig) AS INTEGER)
       END AS n_fields_changed
FROM plane_docs d FULL OUTER JOIN win ON d.id = win.id
