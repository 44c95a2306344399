SELECT src_partition, src_offset, event_ts, page, seq, error FROM decoded
