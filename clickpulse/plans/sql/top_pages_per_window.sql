WITH w AS (
  SELECT make_timestamp(epoch_us(event_ts) // 15000000 * 15000000) AS window_start, page, count(*) AS click_count
  FROM clicks GROUP BY 1, 2
), r AS (
  SELECT window_start, page, click_count,
         row_number() OVER (PARTITION BY window_start ORDER BY click_count DESC, page COLLATE "binary") AS rank
  FROM w
)
SELECT window_start, rank::INTEGER AS rank, page, click_count FROM r WHERE rank <= 3
