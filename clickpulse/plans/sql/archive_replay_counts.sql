WITH published AS (
WITH texts AS (
  SELECT *, try(decode(msg_key)) AS name, try(decode(payload)) AS body FROM statistics_topic
), objects AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS txt FROM texts WHERE regexp_matches(name, '^-?[0-9]+\|')
), valid AS (
  SELECT *, split_part(name, '|', 1)::BIGINT AS start_ms, substr(name, strpos(name, '|') + 1) AS page
  FROM objects WHERE json_type(txt) = 'OBJECT' AND json_type(txt, '$.count') IN ('BIGINT', 'UBIGINT')
)
SELECT epoch_ms(start_ms) AS window_start, page, json_extract(txt, '$.count')::BIGINT AS click_count, msg_partition, msg_offset
FROM valid
QUALIFY row_number() OVER (PARTITION BY start_ms, page ORDER BY log_ts, msg_partition, msg_offset) = 1
), archived AS (
  SELECT time_bucket(INTERVAL 15 SECONDS, make_timestamp(epoch_us(event_ts)), TIMESTAMP '1970-01-01') AS window_start, page, count(*) AS n
  FROM click_archive GROUP BY 1, 2
)
SELECT window_start, page, coalesce(n, 0) AS archive_count, coalesce(click_count, 0) AS published_count,
       coalesce(n, 0) - coalesce(click_count, 0) AS difference
FROM archived FULL JOIN published USING (window_start, page)
