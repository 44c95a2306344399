WITH c AS (SELECT DISTINCT * FROM offset_commits WHERE group_id = 'click-counter'),
pos AS (
  SELECT msg_partition, committed_offset FROM c
  QUALIFY row_number() OVER (PARTITION BY msg_partition ORDER BY commit_ts DESC, committed_offset DESC) = 1
)
SELECT t.msg_partition, t.msg_offset, make_timestamp(epoch_us(t.log_ts)) AS log_ts
FROM click_topic t JOIN pos USING (msg_partition) WHERE t.msg_offset >= pos.committed_offset
