SELECT 'read' AS stage, count(*) AS records FROM decoded
UNION ALL SELECT 'valid', count(*) FROM decoded WHERE error IS NULL
UNION ALL SELECT 'rejected', count(*) FROM decoded WHERE error IS NOT NULL
