WITH RECURSIVE s AS (SELECT section_id, parent_id FROM site_sections),
chain(section_id, ancestor_id, depth, seen) AS (
  SELECT section_id, section_id, 0, [section_id] FROM s
  UNION ALL
  SELECT c.section_id, p.section_id, c.depth + 1, list_append(c.seen, p.section_id)
  FROM chain c JOIN s cur ON cur.section_id = c.ancestor_id JOIN s p ON p.section_id = cur.parent_id
  WHERE NOT list_contains(c.seen, p.section_id)
)
SELECT section_id::INTEGER AS section_id, ancestor_id::INTEGER AS ancestor_id, depth::INTEGER AS depth,
       (arg_max(ancestor_id, depth) OVER (PARTITION BY section_id))::INTEGER AS root_id
FROM chain
