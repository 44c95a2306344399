WITH RECURSIVE ch AS (
  SELECT DISTINCT change_id, page_id, lower(op) AS op, path, section_id, title, change_ts FROM catalog_changes
), steps AS (
  SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY change_id) AS k FROM ch
), pages AS (
  SELECT page_id FROM page_catalog UNION SELECT page_id FROM ch
), fold AS (
  SELECT p.page_id, 0::BIGINT AS k, c.page_id IS NOT NULL AS present,
         c.path, c.section_id, NULL::TIMESTAMPTZ AS change_ts
  FROM pages p LEFT JOIN page_catalog c USING (page_id)
  UNION ALL
  SELECT f.page_id, s.k,
         CASE s.op WHEN 'insert' THEN true WHEN 'delete' THEN false ELSE f.present END,
         CASE WHEN s.op = 'insert' THEN s.path WHEN s.op = 'update' AND f.present THEN coalesce(s.path, f.path) ELSE f.path END,
         CASE WHEN s.op = 'insert' THEN s.section_id WHEN s.op = 'update' AND f.present THEN coalesce(s.section_id, f.section_id) ELSE f.section_id END,
         s.change_ts
  FROM fold f JOIN steps s ON s.page_id = f.page_id AND s.k = f.k + 1
), versions AS (
  SELECT page_id, path, section_id, present, epoch_us(change_ts) AS from_us,
         epoch_us(lead(change_ts) OVER (PARTITION BY page_id ORDER BY k)) AS to_us
  FROM fold
), matched AS (
  SELECT c.src_partition, c.src_offset, max(v.page_id) AS page_id, arg_max(v.section_id, v.page_id) AS section_id
  FROM clicks c JOIN versions v ON v.path = c.page AND v.present
   AND (v.from_us IS NULL OR v.from_us <= epoch_us(c.event_ts))
   AND (v.to_us IS NULL OR epoch_us(c.event_ts) < v.to_us)
  GROUP BY 1, 2
)
SELECT c.src_partition, c.src_offset, c.page, m.page_id, m.section_id
FROM clicks c LEFT JOIN matched m USING (src_partition, src_offset)
