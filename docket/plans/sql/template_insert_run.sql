-- Outcomes of inserting template copies 1000001 to 1001000 into the stored documents.
SELECT CASE WHEN d.id IS NULL THEN 'inserted' ELSE 'conflict' END AS outcome, count(*) AS n_rows
FROM range(1000001, 1001001) r LEFT JOIN plane_docs d ON d.id = CAST(r.range AS VARCHAR)
GROUP BY 1
