WITH o AS (
  SELECT msg_partition, msg_offset,
         lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS prev_offset
  FROM click_topic
)
SELECT msg_partition, prev_offset + 1 AS gap_first, msg_offset - 1 AS gap_last,
       msg_offset - prev_offset - 1 AS missing
FROM o WHERE msg_offset - prev_offset > 1
