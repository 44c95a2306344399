SELECT c.src_partition, c.src_offset, c.page, p.section_id, s.section_name, s.owner_team
FROM clicks c LEFT JOIN page_catalog p ON p.path = c.page LEFT JOIN site_sections s ON s.section_id = p.section_id
