-- Lines per file, blank lines (empty or white space only) counted apart.
SELECT file_name, count(*) AS n_lines, count(*) FILTER (WHERE regexp_full_match(value, '\s*')) AS n_blank
FROM plane_lines GROUP BY file_name
