WITH incoming AS (
  SELECT id, count(*) AS n_rows FROM plane_updates
  WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM plane_docs) GROUP BY id)
SELECT i.id AS incoming_id, d.id AS stored_id, i.n_rows
FROM incoming i JOIN plane_docs d ON abs(length(i.id) - length(d.id)) <= 1 AND damerau_levenshtein(i.id, d.id) = 1
