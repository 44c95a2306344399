WITH t AS (
  SELECT source, list_filter(regexp_split_to_array(lower(text), '[^a-z0-9_]+'), lambda x: x <> '') AS ws
  FROM text_lines WHERE text IS NOT NULL
), tok AS (SELECT source, unnest(ws) AS word FROM t)
SELECT source, word, count(*) AS n FROM tok GROUP BY source, word
