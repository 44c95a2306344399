SELECT text, count(*) AS n_lines, min(line_id) AS first_line_id
FROM text_lines WHERE text IS NOT NULL GROUP BY text HAVING count(*) >= 2
