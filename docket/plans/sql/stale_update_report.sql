-- Incoming reports older than the stored document of their key.
SELECT u.id, u.ts AS incoming_ts, d.ts AS stored_ts, d.ts - u.ts AS lag_ms
FROM plane_updates u JOIN plane_docs d ON u.id = d.id
WHERE u.ts < d.ts
