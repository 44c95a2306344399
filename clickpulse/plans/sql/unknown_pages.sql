SELECT page, count(*) AS clicks, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM clicks c WHERE NOT EXISTS (SELECT 1 FROM page_catalog p WHERE p.path = c.page)
GROUP BY page
