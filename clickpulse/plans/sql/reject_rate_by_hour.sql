SELECT make_timestamp(epoch_us(log_ts) // 3600000000 * 3600000000) AS hour_start,
       count(*) AS messages, count(*) FILTER (WHERE error IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE error IS NOT NULL) / count(*) AS reject_share
FROM decoded GROUP BY 1
