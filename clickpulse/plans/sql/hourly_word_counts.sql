WITH t AS (
  SELECT epoch_us(ingest_ts) // 3600000000 * 3600000000 AS hour_us,
         list_filter(regexp_split_to_array(lower(text), '[^a-z0-9_]+'), lambda x: x <> '') AS ws
  FROM text_lines WHERE text IS NOT NULL
), tok AS (SELECT hour_us, unnest(ws) AS word FROM t)
SELECT make_timestamp(hour_us) AS window_start, word, count(*) AS n FROM tok GROUP BY 1, 2
