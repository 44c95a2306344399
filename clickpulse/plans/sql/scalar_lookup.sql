SELECT src_partition, src_offset, (SELECT min(path) FROM page_catalog WHERE is_live) AS result FROM clicks
