-- Airports reachable from SEA with the fewest flights, by breadth-first search.
WITH RECURSIVE edges AS (
    SELECT DISTINCT upper(regexp_replace(origin, '^\s+|\s+$', '', 'g')) AS src,
                    upper(regexp_replace(destination, '^\s+|\s+$', '', 'g')) AS dst
    FROM flight_delays
),
e AS (SELECT * FROM edges WHERE src IS NOT NULL AND src <> '' AND dst IS NOT NULL AND dst <> ''),
walk(code, hops) AS (
    SELECT 'SEA', 0
    UNION
    SELECT e.dst, w.hops + 1
    FROM walk w JOIN e ON e.src = w.code
    WHERE w.hops < (SELECT count(DISTINCT src) + 1 FROM e)
)
SELECT code, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY code
