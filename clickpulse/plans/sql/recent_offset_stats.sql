WITH r AS (
  SELECT page, seq FROM clicks
  QUALIFY row_number() OVER (PARTITION BY page ORDER BY seq DESC, src_partition DESC, src_offset DESC) <= 500
), g0 AS (
  SELECT page, list(seq ORDER BY seq) AS v, count(*) AS n, min(seq) AS min_seq, max(seq) AS max_seq,
         sum(seq) / count(*) AS mean_seq
  FROM r GROUP BY page
), dev AS (
  SELECT r.page, CASE WHEN count(*) > 1 THEN sqrt(sum((r.seq - g0.mean_seq) ^ 2) / (count(*) - 1)) END AS stddev_seq
  FROM r JOIN g0 USING (page) GROUP BY r.page
), g AS (
  SELECT g0.*, dev.stddev_seq FROM g0 JOIN dev USING (page)
), q AS (
  SELECT g.*, qq.name, least(greatest(qq.q * (n + 1), 1), n) AS pos
  FROM g, (VALUES (0.5, 'p50'), (0.75, 'p75'), (0.95, 'p95'), (0.98, 'p98'), (0.99, 'p99'), (0.999, 'p999')) qq(q, name)
), qv AS (
  SELECT page, name,
         v[floor(pos)::INT] + (pos - floor(pos)) * (v[ceil(pos)::INT] - v[floor(pos)::INT]) AS value
  FROM q
), t AS (SELECT page, count(*) AS n_total FROM clicks GROUP BY page)
SELECT g.page, t.n_total, g.n, g.min_seq, g.max_seq, g.mean_seq::DOUBLE AS mean_seq, g.stddev_seq::DOUBLE AS stddev_seq,
       max(value) FILTER (WHERE name = 'p50')::DOUBLE AS p50,
       max(value) FILTER (WHERE name = 'p75')::DOUBLE AS p75,
       max(value) FILTER (WHERE name = 'p95')::DOUBLE AS p95,
       max(value) FILTER (WHERE name = 'p98')::DOUBLE AS p98,
       max(value) FILTER (WHERE name = 'p99')::DOUBLE AS p99,
       max(value) FILTER (WHERE name = 'p999')::DOUBLE AS p999
FROM g JOIN t USING (page) JOIN qv USING (page)
GROUP BY g.page, t.n_total, g.n, g.min_seq, g.max_seq, g.mean_seq, g.stddev_seq
