WITH reports AS (
    SELECT 1 AS incoming, id, bearing, dist, dest, lon, rtid, ts, secsToDep, lat, speed, orig FROM plane_updates WHERE id IS NOT NULL
    UNION ALL
    SELECT 0, id, bearing, dist, dest, lon, rtid, ts, secsToDep, lat, speed, orig FROM plane_docs
)
SELECT id,
       first(bearing ORDER BY ts DESC NULLS LAST, incoming DESC, bearing DESC) FILTER (bearing IS NOT NULL) AS bearing,
       first(dist ORDER BY ts DESC NULLS LAST, incoming DESC, dist DESC) FILTER (dist IS NOT NULL) AS dist,
       first(dest ORDER BY ts DESC NULLS LAST, incoming DESC, dest DESC) FILTER (dest IS NOT NULL) AS dest,
       first(lon ORDER BY ts DESC NULLS LAST, incoming DESC, lon DESC) FILTER (lon IS NOT NULL) AS lon,
       first(rtid ORDER BY ts DESC NULLS LAST, incoming DESC, rtid DESC) FILTER (rtid IS NOT NULL) AS rtid,
       first(ts ORDER BY ts DESC NULLS LAST, incoming DESC, ts DESC) FILTER (ts IS NOT NULL) AS ts,
       first(secsToDep ORDER BY ts DESC NULLS LAST, incoming DESC, secsToDep DESC) FILTER (secsToDep IS NOT NULL) AS secsToDep,
       first(lat ORDER BY ts DESC NULLS LAST, incoming DESC, lat DESC) FILTER (lat IS NOT NULL) AS lat,
       first(speed ORDER BY ts DESC NULLS LAST, incoming DESC, speed DESC) FILTER (speed IS NOT NULL) AS speed,
       first(orig ORDER BY ts DESC NULLS LAST, incoming DESC, orig DESC) FILTER (orig IS NOT NULL) AS orig
FROM reports GROUP BY id
