WITH w AS (
  SELECT epoch_us(event_ts) // 15000000 * 15000000 AS start_us, page, count(*) AS click_count
  FROM clicks GROUP BY 1, 2
)
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 15000000) AS window_end, page, click_count
FROM w WHERE start_us + 15000000 <= (SELECT max(epoch_us(event_ts)) FROM clicks) - 200000
