-- Per stored incoming key: incoming rows, rows differing from the stored document, newest incoming ts.
SELECT u.id, count(*) AS n_incoming,
       count(*) FILTER (WHERE u.bearing IS DISTINCT FROM d.bearing OR u.dist IS DISTINCT FROM d.dist
           OR u.dest IS DISTINCT FROM d.dest OR u.lon IS DISTINCT FROM d.lon
           OR u.rtid IS DISTINCT FROM d.rtid::BIGINT OR u.ts IS DISTINCT FROM d.ts
           OR u.secsToDep IS DISTINCT FROM d.secsToDep::BIGINT OR u.lat IS DISTINCT FROM d.lat
           OR u.speed IS DISTINCT FROM d.speed OR u.orig IS DISTINCT FROM d.orig) AS n_differing,
       max(u.ts) AS newest_incoming_ts, any_value(d.ts) AS stored_ts
FROM plane_updates u JOIN plane_docs d ON u.id = d.id
GROUP BY u.id
