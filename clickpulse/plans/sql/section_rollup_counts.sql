WITH RECURSIVE s AS (SELECT section_id, parent_id FROM site_sections),
chain(section_id, ancestor_id, depth, seen) AS (
  SELECT section_id, section_id, 0, [section_id] FROM s
  UNION ALL
  SELECT c.section_id, p.section_id, c.depth + 1, list_append(c.seen, p.section_id)
  FROM chain c JOIN s cur ON cur.section_id = c.ancestor_id JOIN s p ON p.section_id = cur.parent_id
  WHERE NOT list_contains(c.seen, p.section_id)
), direct AS (
  SELECT p.section_id, count(*) AS n
  FROM clicks c JOIN page_catalog p ON p.path = c.page JOIN site_sections s ON s.section_id = p.section_id
  GROUP BY 1
), total AS (
  SELECT ch.ancestor_id AS section_id, sum(d.n) AS n FROM chain ch JOIN direct d ON d.section_id = ch.section_id GROUP BY 1
)
SELECT s.section_id, s.section_name, coalesce(d.n, 0)::BIGINT AS direct_clicks, coalesce(t.n, 0)::BIGINT AS total_clicks
FROM site_sections s LEFT JOIN direct d USING (section_id) LEFT JOIN total t USING (section_id)
