SELECT c.group_id, c.topic, c.msg_partition, make_timestamp(epoch_us(c.commit_ts)) AS commit_ts, c.committed_offset,
       max(t.msg_offset) + 1 AS end_offset, count(*) FILTER (WHERE t.msg_offset >= c.committed_offset) AS lag_messages
FROM (SELECT DISTINCT group_id, topic, msg_partition, commit_ts, committed_offset FROM offset_commits) c
LEFT JOIN click_topic t ON t.topic = c.topic AND t.msg_partition = c.msg_partition AND t.log_ts <= c.commit_ts
GROUP BY ALL
