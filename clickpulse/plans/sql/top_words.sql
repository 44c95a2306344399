WITH t AS (
  SELECT list_filter(regexp_split_to_array(lower(text), '[^a-z0-9_]+'), lambda x: x <> '') AS ws
  FROM text_lines WHERE text IS NOT NULL
), tok AS (SELECT unnest(ws) AS word FROM t),
tot AS (SELECT word, count(*) AS n FROM tok GROUP BY word)
SELECT (row_number() OVER (ORDER BY n DESC, word))::INTEGER AS rank, word, n FROM tot
QUALIFY rank <= 100
