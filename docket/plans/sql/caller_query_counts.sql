SELECT 'boarding' AS name, true AS ok, count(*) AS n_rows FROM plane_docs WHERE secsToDep >= 0 AND secsToDep < 600
UNION ALL
SELECT 'hubs', true, count(*) FROM (SELECT dest FROM plane_docs WHERE secsToDep = -1 GROUP BY dest HAVING count(*) > 9)
UNION ALL
SELECT unnest(['dropped', 'flights']), false, NULL
