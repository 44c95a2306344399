SELECT page_id, path, section_id FROM page_catalog WHERE is_live
