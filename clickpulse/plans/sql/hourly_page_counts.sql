SELECT make_timestamp(epoch_us(event_ts) // 3600000000 * 3600000000) AS window_start,
       make_timestamp(epoch_us(event_ts) // 3600000000 * 3600000000 + 3600000000) AS window_end,
       page, count(*) AS click_count
FROM clicks GROUP BY 1, 2, 3
