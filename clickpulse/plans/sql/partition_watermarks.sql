WITH p AS (SELECT src_partition AS msg_partition, count(*) AS valid, max(event_ts) AS max_event_ts FROM clicks GROUP BY 1)
SELECT msg_partition, valid, max_event_ts, max_event_ts - INTERVAL 200 MILLISECOND AS watermark_ts,
       (epoch_us(max(max_event_ts) OVER ()) - epoch_us(max_event_ts)) // 1000 AS behind_ms,
       max_event_ts = min(max_event_ts) OVER () AS slowest
FROM p
