SELECT msg_partition, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       make_timestamp(min(epoch_us(log_ts))) AS first_log_ts, make_timestamp(max(epoch_us(log_ts))) AS last_log_ts,
       count(*) FILTER (WHERE payload IS NULL) AS null_payloads,
       count(*) FILTER (WHERE msg_key IS NOT NULL) AS keyed
FROM click_topic GROUP BY msg_partition
