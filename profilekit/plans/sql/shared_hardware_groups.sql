-- Vehicles joined by shared devices and SIM cards, found by passing on the smallest vehicle id.
WITH RECURSIVE keys AS (
  SELECT entityId, 'd' || deviceUniqueId_fk AS key FROM entities
  WHERE regexp_replace(deviceUniqueId_fk, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') NOT IN ('', 'null', 'NULL', 'Null', 'nan', 'NaN', 'NAN', 'none', 'None', 'NONE')
  UNION ALL SELECT entityId, 's' || simId FROM entities WHERE simId IS NOT NULL),
shared AS (SELECT entityId, key FROM keys WHERE key IN (SELECT key FROM keys GROUP BY key HAVING count(DISTINCT entityId) > 1)),
reached AS (
  SELECT entityId, entityId AS other FROM shared
  UNION SELECT r.entityId, b.entityId FROM reached r JOIN shared a ON a.entityId = r.other JOIN shared b ON a.key = b.key),
groups AS (SELECT entityId, min(other) AS group_id, count(*) AS vehicles FROM reached GROUP BY entityId)
SELECT entityId, group_id, vehicles, entityId IN (SELECT entityId FROM shared WHERE key LIKE 'd%') AS shares_device, entityId IN (SELECT entityId FROM shared WHERE key LIKE 's%') AS shares_sim
FROM groups
