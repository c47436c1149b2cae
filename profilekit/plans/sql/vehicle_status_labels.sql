-- Vehicle status code and label.
SELECT entityId, status AS status_code,
  CASE status WHEN 1 THEN 'Activated' WHEN 0 THEN 'Deactivated' WHEN 4 THEN 'UAT' END AS status
FROM entities
