WITH objects AS (
  SELECT src_partition, src_offset, error AS first_error, CASE WHEN error <> 'not_json' THEN decode(payload) END AS txt
  FROM decoded WHERE error IS NOT NULL
), fields AS (
  SELECT *, json_extract_string(txt, '$.timestamp') AS ts, json_type(txt, '$.timestamp') AS ts_type,
         json_extract_string(txt, '$.offset') AS off_text, json_type(txt, '$.offset') AS off_type,
         json_extract_string(txt, '$.page') AS page
  FROM objects WHERE json_type(txt, '$.page') = 'VARCHAR'
), times AS (
  SELECT *, CASE
      WHEN ts_type IN ('BIGINT', 'UBIGINT') THEN epoch_ms(ts::BIGINT)
      WHEN ts_type <> 'VARCHAR' THEN NULL
      WHEN regexp_full_match(ts, '[0-9-]{10}T[0-9:]{8}Z') THEN try_strptime(ts, '%Y-%m-%dT%H:%M:%SZ')
      WHEN regexp_full_match(ts, '[0-9-]{10} (0[1-9]|1[0-2]):[0-9:]{9}') THEN
        try_strptime(ts[:19], '%d-%m-%Y %H:%M:%S') + to_milliseconds(ts[21:]::INT)
        - CASE WHEN ts[12:13] = '12' THEN INTERVAL 12 HOURS ELSE INTERVAL 0 HOURS END
      WHEN regexp_full_match(ts, '[0-9-]{10} [0-9:]{12}') THEN
        try_strptime(ts[:19], '%d-%m-%Y %H:%M:%S') + to_milliseconds(ts[21:]::INT)
    END AS event_ts,
    CASE WHEN off_type IS NULL OR off_type = 'NULL' THEN 0
         WHEN regexp_full_match(off_text, '[+-]?[0-9]+') THEN try_cast(off_text AS BIGINT) END AS seq
  FROM fields
)
SELECT src_partition, src_offset, first_error, event_ts, page, seq FROM times WHERE event_ts IS NOT NULL AND seq IS NOT NULL
