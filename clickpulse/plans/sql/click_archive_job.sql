SELECT src_partition, src_offset, event_ts, page, seq, event_ts::DATE AS event_date,
       encode('{"timestamp":"' || strftime(event_ts, '%d-%m-%Y %I:%M:%S:%g') || '","page":'
              || to_json(page)::VARCHAR || ',"offset":' || seq::VARCHAR || '}') AS payload
FROM clicks
