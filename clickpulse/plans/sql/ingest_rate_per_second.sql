SELECT make_timestamp(epoch_us(log_ts) // 1000000 * 1000000) AS second_start,
       count(*) AS messages, count(*) FILTER (WHERE error IS NULL) AS valid
FROM decoded GROUP BY 1
