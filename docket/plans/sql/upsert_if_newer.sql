-- Upsert where the latest incoming report replaces a stored document only when newer.
WITH w AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC NULLS LAST, bearing DESC NULLS LAST,
        dest DESC NULLS LAST, dist DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST,
        orig DESC NULLS LAST, rtid DESC NULLS LAST, secsToDep DESC NULLS LAST, speed DESC NULLS LAST) AS rn
    FROM plane_updates WHERE id IS NOT NULL
),
win AS (SELECT * FROM w WHERE rn = 1),
j AS (
    SELECT d.id AS s_id, win.id AS w_id,
           win.id IS NOT NULL AND (d.id IS NULL OR win.ts > d.ts OR (d.ts IS NULL AND win.ts IS NOT NULL)) AS take_new,
           d.bearing AS s_bearing, d.dist AS s_dist, d.dest AS s_dest, d.lon AS s_lon, d.rtid::BIGINT AS s_rtid,
           d.ts AS s_ts, d.secsToDep::BIGINT AS s_secsToDep, d.lat AS s_lat, d.speed AS s_speed, d.orig AS s_orig,
           win.bearing AS w_bearing, win.dist AS w_dist, win.dest AS w_dest, win.lon AS w_lon, win.rtid AS w_rtid,
           win.ts AS w_ts, win.secsToDep AS w_secsToDep, win.lat AS w_lat, win.speed AS w_speed, win.orig AS w_orig
    FROM plane_docs d FULL OUTER JOIN win ON d.id = win.id
)
SELECT CASE WHEN take_new THEN w_id ELSE s_id END AS id,
       CASE WHEN take_new THEN w_bearing ELSE s_bearing END AS bearing,
       CASE WHEN take_new THEN w_dist ELSE s_dist END AS dist,
       CASE WHEN take_new THEN w_dest ELSE s_dest END AS dest,
       CASE WHEN take_new THEN w_lon ELSE s_lon END AS lon,
       CASE WHEN take_new THEN w_rtid ELSE s_rtid END AS rtid,
       CASE WHEN take_new THEN w_ts ELSE s_ts END AS ts,
       CASE WHEN take_new THEN w_secsToDep ELSE s_secsToDep END AS secsToDep,
       CASE WHEN take_new THEN w_lat ELSE s_lat END AS lat,
       CASE WHEN take_new THEN w_speed ELSE s_speed END AS speed,
       CASE WHEN take_new THEN w_orig ELSE s_orig END AS orig
FROM j
