SELECT make_timestamp(epoch_us(c.event_ts) // 15000000 * 15000000) AS window_start,
       make_timestamp(epoch_us(c.event_ts) // 15000000 * 15000000 + 15000000) AS window_end,
       p.section_id, count(*) AS click_count
FROM clicks c JOIN page_catalog p ON p.path = c.page
WHERE p.section_id IS NOT NULL
GROUP BY 1, 2, 3
