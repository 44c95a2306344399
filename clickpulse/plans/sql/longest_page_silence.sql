WITH t AS (SELECT DISTINCT page, event_ts FROM clicks),
g AS (
  SELECT page, lag(event_ts) OVER (PARTITION BY page ORDER BY event_ts) AS gap_start, event_ts AS gap_end FROM t
)
SELECT page, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000 AS gap_ms, gap_start, gap_end
FROM g WHERE gap_start IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY page ORDER BY epoch_us(gap_end) - epoch_us(gap_start) DESC, gap_start) = 1
