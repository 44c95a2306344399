WITH d AS (
  SELECT src_partition AS msg_partition, floor((epoch_us(log_ts) - epoch_us(event_ts)) / 1000)::BIGINT AS delay_ms
  FROM clicks
), r AS (
  SELECT msg_partition, delay_ms, row_number() OVER (PARTITION BY msg_partition ORDER BY delay_ms) AS k,
         count(*) OVER (PARTITION BY msg_partition) AS n
  FROM d
)
SELECT msg_partition, max(n) AS n, min(delay_ms) AS min_delay_ms, max(delay_ms) AS max_delay_ms,
       max(delay_ms) FILTER (WHERE k = ceil(0.5 * n)) AS p50_delay_ms,
       max(delay_ms) FILTER (WHERE k = ceil(0.99 * n)) AS p99_delay_ms,
       count(*) FILTER (WHERE delay_ms > 200) AS over_200ms
FROM r GROUP BY msg_partition
