WITH s AS (
  SELECT page, epoch_us(event_ts) // 15000000 * 15000000 - k * 15000000 AS start_us
  FROM clicks, range(0, 4) AS r(k)
)
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 60000000) AS window_end,
       page, count(*) AS click_count
FROM s GROUP BY 1, 2, 3
