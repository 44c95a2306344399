WITH RECURSIVE ch AS (
  SELECT DISTINCT change_id, page_id, lower(op) AS op, path, section_id, title, epoch_us(change_ts) AS us FROM catalog_changes
), moments AS (
  SELECT DISTINCT page_id, us FROM ch UNION SELECT page_id, NULL FROM page_catalog
), steps AS (
  SELECT m.page_id, m.us, ch.* EXCLUDE (page_id, us), row_number() OVER (PARTITION BY m.page_id, m.us ORDER BY change_id) AS k
  FROM moments m JOIN ch ON ch.page_id = m.page_id AND ch.us <= m.us
), fold AS (
  SELECT m.page_id, m.us, 0::BIGINT AS k, c.page_id IS NOT NULL AS present, c.path, c.section_id, c.title
  FROM moments m LEFT JOIN page_catalog c USING (page_id)
  UNION ALL
  SELECT f.page_id, f.us, s.k,
         CASE s.op WHEN 'insert' THEN true WHEN 'delete' THEN false ELSE f.present END,
         CASE WHEN s.op = 'insert' THEN s.path WHEN s.op = 'update' AND f.present THEN coalesce(s.path, f.path) ELSE f.path END,
         CASE WHEN s.op = 'insert' THEN s.section_id WHEN s.op = 'update' AND f.present THEN coalesce(s.section_id, f.section_id) ELSE f.section_id END,
         CASE WHEN s.op = 'insert' THEN s.title WHEN s.op = 'update' AND f.present THEN coalesce(s.title, f.title) ELSE f.title END
  FROM fold f JOIN steps s ON s.page_id = f.page_id AND s.us IS NOT DISTINCT FROM f.us AND s.k = f.k + 1
), states AS (
  SELECT page_id, us, CASE WHEN present THEN {'path': path, 'section_id': section_id, 'title': title} END AS state
  FROM fold QUALIFY row_number() OVER (PARTITION BY page_id, us ORDER BY k DESC) = 1
), starts AS (
  SELECT *, lag(state) OVER w AS before, row_number() OVER w AS r FROM states WINDOW w AS (PARTITION BY page_id ORDER BY us NULLS FIRST)
), spans AS (
  SELECT *, lead(us) OVER (PARTITION BY page_id ORDER BY us NULLS FIRST) AS until
  FROM starts WHERE state IS DISTINCT FROM before
)
SELECT page_id, (row_number() OVER (PARTITION BY page_id ORDER BY us NULLS FIRST))::INT AS version, state.path AS path,
       state.section_id AS section_id, state.title AS title, make_timestamp(us) AS valid_from, make_timestamp(until) AS valid_to
FROM spans WHERE state IS NOT NULL
