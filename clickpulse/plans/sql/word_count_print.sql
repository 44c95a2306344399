WITH t AS (
  SELECT line_id, list_filter(regexp_split_to_array(lower(text), '[^a-z0-9_]+'), lambda x: x <> '') AS ws
  FROM text_lines WHERE text IS NOT NULL
), tok AS (
  SELECT line_id, unnest(range(0, len(ws)))::INTEGER AS pos, unnest(ws) AS word FROM t WHERE len(ws) > 0
), counted AS (
  SELECT line_id, pos, word,
         count(*) OVER (PARTITION BY word ORDER BY line_id, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
  FROM tok
)
SELECT line_id, pos, '(' || word || ',' || n::VARCHAR || ')' AS line FROM counted
