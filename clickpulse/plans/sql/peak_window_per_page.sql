WITH w AS (
  SELECT make_timestamp(epoch_us(event_ts) // 15000000 * 15000000) AS window_start, page, count(*) AS click_count
  FROM clicks GROUP BY 1, 2
)
SELECT page, window_start, click_count FROM w
QUALIFY row_number() OVER (PARTITION BY page ORDER BY click_count DESC, window_start) = 1
