WITH ranked AS (
  SELECT src_partition, src_offset, page,
         first_value(src_partition) OVER w AS first_partition,
         first_value(src_offset) OVER w AS first_offset,
         row_number() OVER w AS copy_no
  FROM clicks
  WINDOW w AS (PARTITION BY payload ORDER BY src_partition, src_offset
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT src_partition, src_offset, first_partition, first_offset, page FROM ranked WHERE copy_no > 1
