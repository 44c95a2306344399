WITH typed AS (
  SELECT *, json_type(decode(payload), '$.timestamp') = 'VARCHAR' AND event_ts + INTERVAL 12 HOURS <= log_ts AS moved FROM clicks
)
SELECT src_partition, src_offset, page, event_ts,
       CASE WHEN moved THEN event_ts + INTERVAL 12 HOURS ELSE event_ts END AS true_ts, moved
FROM typed
