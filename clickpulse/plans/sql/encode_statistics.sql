WITH w AS (
  SELECT epoch_us(event_ts) // 15000000 * 15000000 AS start_us, page, count(*) AS n
  FROM clicks GROUP BY 1, 2
)
SELECT make_timestamp(start_us) AS window_start, page,
       encode((start_us // 1000)::VARCHAR || '|' || page) AS msg_key,
       encode('{"windowStart":"' || strftime(make_timestamp(start_us), '%d-%m-%Y %I:%M:%S:%g')
              || '","windowEnd":"' || strftime(make_timestamp(start_us + 15000000), '%d-%m-%Y %I:%M:%S:%g')
              || '","page":' || to_json(page)::VARCHAR || ',"count":' || n::VARCHAR || '}') AS payload
FROM w
