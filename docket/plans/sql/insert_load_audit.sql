-- Counts around an insert-if-absent load of the incoming batch.
WITH s AS (
    SELECT (SELECT count(*) FROM plane_docs) AS count_before,
           (SELECT count(DISTINCT id) FROM plane_updates u WHERE id IS NOT NULL
                AND NOT EXISTS (SELECT 1 FROM plane_docs d WHERE d.id = u.id)) AS added,
           (SELECT count(*) FROM plane_updates u WHERE EXISTS (SELECT 1 FROM plane_docs d WHERE d.id = u.id)) AS skipped_stored,
           (SELECT count(*) FROM plane_updates WHERE id IS NULL) AS skipped_null,
           (SELECT count(*) FROM plane_updates) AS incoming_rows
)
SELECT count_before, count_before + added AS count_after, added, skipped_stored, skipped_null,
       incoming_rows - added - skipped_stored - skipped_null AS skipped_repeat, incoming_rows
FROM s
