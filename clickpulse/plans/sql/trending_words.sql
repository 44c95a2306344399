WITH tokens AS (
  SELECT date_trunc('hour', make_timestamp(epoch_us(ingest_ts))) AS hour_start,
         unnest(list_filter(regexp_split_to_array(lower(text), '[^a-z0-9_]+'), lambda x: x <> '')) AS word
  FROM text_lines WHERE text IS NOT NULL
), counts AS (SELECT hour_start, word, count(*) AS n FROM tokens GROUP BY 1, 2), hours AS (
  SELECT hour_start, sum(n) AS all_n FROM counts GROUP BY 1
), before AS (
  SELECT h.hour_start, h.all_n, sum(b.all_n) AS all_before FROM hours h JOIN hours b
  ON b.hour_start < h.hour_start AND b.hour_start >= h.hour_start - INTERVAL 24 HOURS GROUP BY 1, 2
), words AS (
  SELECT c.hour_start, c.word, c.n, coalesce(sum(b.n), 0)::BIGINT AS n_before FROM counts c LEFT JOIN counts b
  ON b.word = c.word AND b.hour_start < c.hour_start AND b.hour_start >= c.hour_start - INTERVAL 24 HOURS GROUP BY 1, 2, 3
), scored AS (
  SELECT *, (n + n_before) / (all_n + all_before) AS r FROM words JOIN before USING (hour_start) WHERE n * all_before > n_before * all_n
), ranked AS (
  SELECT hour_start, word, n, n_before,
         2 * (n * ln(n / (r * all_n)) + CASE WHEN n_before = 0 THEN 0 ELSE n_before * ln(n_before / (r * all_before)) END) AS score
  FROM scored
)
SELECT hour_start, (row_number() OVER (PARTITION BY hour_start ORDER BY score DESC, word))::INT AS rank, word, n, n_before, score
FROM ranked QUALIFY rank <= 10
