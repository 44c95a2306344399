SELECT page, count(*) AS click_count FROM clicks GROUP BY page
