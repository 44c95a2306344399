WITH c AS (SELECT DISTINCT * FROM offset_commits),
o AS (
  SELECT group_id, msg_partition, commit_ts, committed_offset,
         lag(committed_offset) OVER (PARTITION BY group_id, msg_partition ORDER BY commit_ts, committed_offset) AS from_offset
  FROM c
)
SELECT group_id, msg_partition, make_timestamp(epoch_us(commit_ts)) AS commit_ts, from_offset, committed_offset AS to_offset
FROM o WHERE committed_offset < from_offset
