SELECT src_partition, src_offset, log_ts, error, payload FROM decoded WHERE error IS NOT NULL
