-- Key rule violations of a strict insert of the incoming batch.
SELECT 'missing_id' AS reason, CAST(NULL AS VARCHAR) AS id, count(*) AS n_rows
FROM plane_updates WHERE id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'conflict', u.id, count(*) FROM plane_updates u JOIN plane_docs d ON d.id = u.id GROUP BY u.id
UNION ALL
SELECT 'duplicate', u.id, count(*) FROM plane_updates u
WHERE u.id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM plane_docs d WHERE d.id = u.id)
GROUP BY u.id HAVING count(*) > 1
