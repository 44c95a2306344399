SELECT c.src_partition, c.src_offset, c.page, p.page_id, p.section_id, p.title
FROM clicks c LEFT JOIN page_catalog p ON p.path = c.page
