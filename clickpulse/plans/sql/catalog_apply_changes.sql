WITH RECURSIVE ch AS (
  SELECT DISTINCT change_id, page_id, lower(op) AS op, path, section_id, title FROM catalog_changes
), steps AS (
  SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY change_id) AS k FROM ch
), pages AS (
  SELECT page_id FROM page_catalog UNION SELECT page_id FROM ch
), fold AS (
  SELECT p.page_id, 0::BIGINT AS k, c.page_id IS NOT NULL AS present,
         c.path, c.section_id, c.title, NULL::BIGINT AS last_change_id
  FROM pages p LEFT JOIN page_catalog c USING (page_id)
  UNION ALL
  SELECT f.page_id, s.k,
         CASE s.op WHEN 'insert' THEN true WHEN 'delete' THEN false ELSE f.present END,
         CASE WHEN s.op = 'insert' THEN s.path WHEN s.op = 'update' AND f.present THEN coalesce(s.path, f.path) ELSE f.path END,
         CASE WHEN s.op = 'insert' THEN s.section_id WHEN s.op = 'update' AND f.present THEN coalesce(s.section_id, f.section_id) ELSE f.section_id END,
         CASE WHEN s.op = 'insert' THEN s.title WHEN s.op = 'update' AND f.present THEN coalesce(s.title, f.title) ELSE f.title END,
         CASE WHEN s.op = 'insert' OR f.present THEN s.change_id ELSE f.last_change_id END
  FROM fold f JOIN steps s ON s.page_id = f.page_id AND s.k = f.k + 1
), last AS (
  SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY k DESC) AS r FROM fold
)
SELECT page_id, path, section_id, title, last_change_id FROM last WHERE r = 1 AND present
