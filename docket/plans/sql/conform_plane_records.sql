-- Incoming reports in the declared types; values that do not fit are nulled and named.
SELECT id, bearing, dist, dest, lon, TRY_CAST(rtid AS INTEGER) AS rtid, ts,
       TRY_CAST(secsToDep AS INTEGER) AS secsToDep, lat, speed, orig,
       list_filter([CASE WHEN rtid IS NOT NULL AND TRY_CAST(rtid AS INTEGER) IS NULL THEN 'rtid' END,
                    CASE WHEN secsToDep IS NOT NULL AND TRY_CAST(secsToDep AS INTEGER) IS NULL THEN 'secsToDep' END],
                   lambda x: x IS NOT NULL) AS invalid_fields
FROM plane_updates
