WITH o AS (
  SELECT src_partition, event_ts,
         max(event_ts) OVER (PARTITION BY src_partition ORDER BY src_offset
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM clicks
)
SELECT src_partition AS msg_partition, count(*) AS valid,
       count(*) FILTER (WHERE event_ts < max_before) AS out_of_order,
       count(*) FILTER (WHERE event_ts < max_before) / count(*) AS share
FROM o GROUP BY src_partition
