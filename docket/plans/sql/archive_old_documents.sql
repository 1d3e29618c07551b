SELECT id, bearing, dist, dest, lon, rtid, ts, secsToDep, lat, speed, orig,
       CASE WHEN CASE WHEN ts < 100000000000 THEN ts * 1000 ELSE ts END < 1778112000000
            THEN 'archive' ELSE 'collection' END AS place
FROM plane_docs
