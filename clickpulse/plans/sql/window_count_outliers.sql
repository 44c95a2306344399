WITH w AS (
  SELECT make_timestamp(epoch_us(event_ts) // 15000000 * 15000000) AS window_start, page, count(*) AS click_count
  FROM clicks GROUP BY 1, 2
), m AS (
  SELECT page, count(*) AS windows, quantile_cont(click_count, 0.5) AS median_count FROM w GROUP BY page
), d AS (
  SELECT w.*, m.median_count, abs(w.click_count - m.median_count) AS dev
  FROM w JOIN m USING (page) WHERE m.windows >= 20
), mad AS (
  SELECT page, quantile_cont(dev, 0.5) AS mad FROM d GROUP BY page
)
SELECT d.window_start, d.page, d.click_count, d.median_count::DOUBLE AS median_count, mad.mad::DOUBLE AS mad
FROM d JOIN mad USING (page) WHERE mad.mad > 0 AND d.dev > 5 * mad.mad
