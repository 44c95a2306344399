WITH texts AS (
  SELECT page, rtrim(lower(split_part(page, '?', 1)), '/') AS plain, count(*) AS n FROM clicks GROUP BY 1, 2
), owned AS (
  SELECT t.n, (SELECT min(page_id) FROM page_catalog c WHERE c.path = t.page) AS exact_id,
         (SELECT min(page_id) FROM page_catalog c WHERE rtrim(lower(split_part(c.path, '?', 1)), '/') = t.plain) AS plain_id
  FROM texts t
)
SELECT c.page_id, c.path, coalesce((SELECT sum(n) FROM owned WHERE exact_id = c.page_id), 0)::BIGINT AS exact_clicks,
       coalesce((SELECT sum(n) FROM owned WHERE exact_id IS NULL AND plain_id = c.page_id), 0)::BIGINT AS variant_clicks,
       (SELECT count(*) FROM owned WHERE exact_id IS NULL AND plain_id = c.page_id) AS variants
FROM page_catalog c
