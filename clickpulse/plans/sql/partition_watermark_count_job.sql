WITH parts AS (
  SELECT src_partition AS part, max((log_ts, src_partition, src_offset)) AS ended FROM decoded GROUP BY 1
), reached AS (
  -- What each partition's valid clicks had reached before each message.
  SELECT d.*, part, (d.log_ts, d.src_partition, d.src_offset) <= ended AS goes_on,
         max(CASE WHEN src_partition = part AND error IS NULL THEN epoch_us(event_ts) END)
           OVER (PARTITION BY part ORDER BY log_ts, src_partition, src_offset
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_us
  FROM decoded d, parts
), clicked AS (
  SELECT src_partition, src_offset, page, epoch_us(event_ts) // 15000000 * 15000000 AS start_us,
         CASE WHEN bool_and(max_us IS NOT NULL) THEN min(max_us) - 200000 END AS watermark_us
  FROM reached WHERE error IS NULL AND goes_on GROUP BY ALL
)
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 15000000) AS window_end, page,
       count(*) FILTER (WHERE watermark_us IS NULL OR start_us + 15000000 - 1000 > watermark_us) AS click_count,
       count(*) FILTER (WHERE start_us + 15000000 - 1000 <= watermark_us) AS late_clicks
FROM clicked GROUP BY start_us, page
