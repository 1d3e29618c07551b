-- One row per incoming report and failed physical range check.
SELECT id, 'lat' AS field, lat AS value FROM plane_updates WHERE lat < -90 OR lat > 90
UNION ALL SELECT id, 'lon', lon FROM plane_updates WHERE lon < -180 OR lon > 180
UNION ALL SELECT id, 'bearing', bearing FROM plane_updates WHERE bearing < -180 OR bearing > 180
UNION ALL SELECT id, 'speed', speed FROM plane_updates WHERE speed < 0
UNION ALL SELECT id, 'dist', dist FROM plane_updates WHERE dist < 0
UNION ALL SELECT id, 'secsToDep', secsToDep::DOUBLE FROM plane_updates WHERE secsToDep < -1
