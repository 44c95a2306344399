WITH t AS (
  SELECT line_id, list_filter(regexp_split_to_array(lower(text), '[^a-z0-9_]+'), lambda x: x <> '') AS ws
  FROM text_lines WHERE text IS NOT NULL
)
SELECT line_id, unnest(range(0, len(ws)))::INTEGER AS pos, unnest(ws) AS word FROM t WHERE len(ws) > 0
