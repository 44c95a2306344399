WITH w AS (
  SELECT epoch_us(event_ts) // 15000000 * 15000000 AS start_us, page, count(*) AS click_count
  FROM clicks GROUP BY 1, 2
)
SELECT make_timestamp(a.start_us) AS window_start, a.page, a.click_count,
       coalesce(b.click_count, 0) AS prev_count, a.click_count - coalesce(b.click_count, 0) AS delta
FROM w a LEFT JOIN w b ON b.page = a.page AND b.start_us = a.start_us - 15000000
