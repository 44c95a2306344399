SELECT page, count(*) AS clicks, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts,
       min(log_ts) AS first_log_ts
FROM clicks GROUP BY page
