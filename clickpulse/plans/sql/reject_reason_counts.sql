SELECT error, count(*) AS messages FROM decoded WHERE error IS NOT NULL GROUP BY error
