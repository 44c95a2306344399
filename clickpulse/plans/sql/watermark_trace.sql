WITH m AS (
  SELECT epoch_us(log_ts) // 60000000 * 60000000 AS minute_us, count(*) AS messages,
         max(epoch_us(event_ts)) FILTER (WHERE error IS NULL) AS max_event_us
  FROM decoded GROUP BY 1
)
SELECT make_timestamp(minute_us) AS minute_start, messages,
       make_timestamp(max(max_event_us) OVER (ORDER BY minute_us ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 200000)
         AS watermark_ts
FROM m
