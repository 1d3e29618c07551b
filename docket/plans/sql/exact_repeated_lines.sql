-- Non-blank line texts found on more than one line, with the first occurrence.
SELECT value, count(*) AS n_lines, count(DISTINCT file_name) AS n_files,
       first(line_id ORDER BY arrived_at, file_name, line_no) AS first_line_id
FROM plane_lines
WHERE NOT regexp_full_match(value, '\s*')
GROUP BY value HAVING count(*) > 1
