WITH d AS (SELECT DISTINCT event_ts, page, seq FROM clicks)
SELECT make_timestamp(epoch_us(event_ts) // 15000000 * 15000000) AS window_start,
       make_timestamp(epoch_us(event_ts) // 15000000 * 15000000 + 15000000) AS window_end,
       page, count(*) AS click_count
FROM d GROUP BY 1, 2, 3
