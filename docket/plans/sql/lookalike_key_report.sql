-- Distinct keys sharing a normal form (trimmed, lower-cased, leading zeros dropped).
WITH keys AS (
    SELECT id FROM plane_docs UNION SELECT id FROM plane_updates WHERE id IS NOT NULL
),
n AS (
    SELECT id, lower(regexp_replace(id, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS k FROM keys
),
f AS (
    SELECT id, CASE WHEN regexp_full_match(k, '[0-9]+')
                    THEN coalesce(nullif(regexp_replace(k, '^0+', ''), ''), '0') ELSE k END AS normal
    FROM n
)
SELECT normal, count(*)::INTEGER AS n_keys, list_sort(list(id)) AS keys
FROM f GROUP BY normal HAVING count(*) >= 2
