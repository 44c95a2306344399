WITH pos AS (
  SELECT group_id, msg_partition, committed_offset, commit_ts FROM offset_commits
  QUALIFY row_number() OVER (PARTITION BY group_id, msg_partition ORDER BY commit_ts DESC, committed_offset DESC) = 1
)
SELECT p.group_id, p.msg_partition, p.committed_offset,
       (SELECT max(msg_offset) + 1 FROM click_topic t WHERE t.msg_partition = p.msg_partition) AS end_offset,
       (SELECT count(*) FROM click_topic t WHERE t.msg_partition = p.msg_partition
                                          AND t.msg_offset >= p.committed_offset) AS lag_messages,
       make_timestamp(epoch_us(p.commit_ts)) AS last_commit_ts
FROM pos p
