SELECT src_partition, src_offset, page,
       row_number() OVER (PARTITION BY page ORDER BY event_ts, src_partition, src_offset) AS n
FROM clicks
