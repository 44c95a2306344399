WITH o AS (
  SELECT src_partition, src_offset, page, event_ts,
         max(epoch_us(event_ts)) OVER (ORDER BY log_ts, src_partition, src_offset
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 200000 AS wm_us,
         epoch_us(event_ts) // 15000000 * 15000000 AS start_us
  FROM clicks
)
SELECT src_partition, src_offset, page, event_ts, make_timestamp(start_us) AS window_start,
       make_timestamp(wm_us) AS watermark_ts
FROM o WHERE start_us + 15000000 - 1000 <= wm_us
