WITH pos AS (
  SELECT msg_partition, committed_offset FROM offset_commits WHERE group_id = 'click-counter'
  QUALIFY row_number() OVER (PARTITION BY msg_partition ORDER BY commit_ts DESC, committed_offset DESC) = 1
), w AS (
  SELECT epoch_us(log_ts) // 15000000 * 15000000 AS start_us, page, count(*) AS n
  FROM clicks JOIN pos ON src_partition = msg_partition AND src_offset >= committed_offset GROUP BY 1, 2
)
SELECT make_timestamp(start_us) AS window_start, page, n AS click_count,
       encode((start_us // 1000)::VARCHAR || '|' || page) AS msg_key,
       encode('{"windowStart":"' || strftime(make_timestamp(start_us), '%d-%m-%Y %I:%M:%S:%g')
              || '","windowEnd":"' || strftime(make_timestamp(start_us + 15000000), '%d-%m-%Y %I:%M:%S:%g')
              || '","page":' || to_json(page)::VARCHAR || ',"count":' || n::VARCHAR || '}') AS payload
FROM w
