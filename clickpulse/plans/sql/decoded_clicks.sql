-- Reference decoding of click_topic in DuckDB SQL, one row per message:
-- src_partition, src_offset, log_ts, payload, event_ts, page, seq, error.
-- Checks run in order: not_json, unknown_field, missing_field, bad_timestamp, bad_offset.
WITH raw AS (
  SELECT msg_partition AS src_partition, msg_offset AS src_offset, log_ts, payload,
         try(decode(payload)) AS utf8
  FROM click_topic
), parsed AS (
  SELECT *, CASE WHEN json_valid(utf8) THEN utf8 END AS json_txt FROM raw
), objects AS (
  SELECT *, CASE WHEN json_type(json_txt) = 'OBJECT' THEN json_txt END AS txt FROM parsed
), typed AS (
  SELECT *,
         txt IS NOT NULL AS is_object,
         json_keys(txt) AS keys,
         json_type(txt, '$.timestamp') AS ts_type,
         json_type(txt, '$.page') AS page_type,
         json_type(txt, '$.offset') AS off_type
  FROM objects
), valued AS (
  SELECT *,
         CASE WHEN ts_type = 'VARCHAR' THEN json_extract_string(txt, '$.timestamp') END AS ts_text,
         CASE WHEN ts_type IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(txt, '$.timestamp') AS BIGINT) END AS ts_num,
         CASE WHEN off_type = 'VARCHAR' THEN json_extract_string(txt, '$.offset') END AS off_text,
         CASE WHEN off_type IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(txt, '$.offset') AS BIGINT) END AS off_num
  FROM typed
), converted AS (
  SELECT *,
         CASE
           WHEN ts_type = 'VARCHAR' THEN
             CASE WHEN regexp_full_match(ts_text, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}:[0-9]{3}')
                   AND substr(ts_text, 12, 2)::INT BETWEEN 1 AND 12
                   AND substr(ts_text, 15, 2)::INT < 60 AND substr(ts_text, 18, 2)::INT < 60
                   AND try_strptime(substr(ts_text, 1, 10), '%d-%m-%Y') IS NOT NULL
                  THEN epoch_ms(epoch_ms(try_strptime(substr(ts_text, 1, 10), '%d-%m-%Y'))
                       + (substr(ts_text, 12, 2)::INT % 12) * 3600000
                       + substr(ts_text, 15, 2)::INT * 60000
                       + substr(ts_text, 18, 2)::INT * 1000
                       + substr(ts_text, 21, 3)::INT)
             END
           WHEN ts_num BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(ts_num)
         END AS ts_value,
         CASE
           WHEN off_type IS NULL OR off_type = 'NULL' THEN 0::BIGINT
           WHEN off_type IN ('BIGINT', 'UBIGINT') THEN off_num
           WHEN off_type = 'VARCHAR' AND regexp_full_match(off_text, '[+-]?[0-9]+') THEN try_cast(off_text AS BIGINT)
         END AS seq_value
  FROM valued
), checked AS (
  SELECT *,
         CASE
           WHEN NOT coalesce(is_object, false) THEN 'not_json'
           WHEN len(list_filter(keys, lambda k: k NOT IN ('timestamp', 'page', 'offset'))) > 0 THEN 'unknown_field'
           WHEN ts_type IS NULL OR ts_type NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
                OR page_type IS DISTINCT FROM 'VARCHAR' THEN 'missing_field'
           WHEN ts_value IS NULL THEN 'bad_timestamp'
           WHEN seq_value IS NULL THEN 'bad_offset'
         END AS error
  FROM converted
)
SELECT src_partition, src_offset, make_timestamp(epoch_us(log_ts)) AS log_ts, payload,
       CASE WHEN error IS NULL THEN ts_value END AS event_ts,
       CASE WHEN error IS NULL THEN json_extract_string(txt, '$.page') END AS page,
       CASE WHEN error IS NULL THEN seq_value END AS seq,
       error
FROM checked
