-- Clients, vehicles and potential fleet per key account manager.
WITH clients AS (
  SELECT loginId, keyAccountManager, totalPotentialVehicles FROM client_details WHERE partnerLoginId = 8148
  QUALIFY row_number() OVER (PARTITION BY loginId ORDER BY CASE WHEN updatedAt BETWEEN 0 AND 9223372036 THEN updatedAt END DESC NULLS LAST, CASE WHEN createdAt BETWEEN 0 AND 9223372036 THEN createdAt END ASC NULLS LAST, id ASC) = 1),
fleets AS (
  SELECT c.loginId, c.keyAccountManager, c.totalPotentialVehicles, count(e.entityId) AS vehicles, count(*) FILTER (WHERE e.status = 1) AS activated
  FROM clients c LEFT JOIN entities e ON e.clientLoginId IS NOT DISTINCT FROM c.loginId GROUP BY ALL),
managers AS (
  SELECT keyAccountManager, count(*) AS clients, CAST(sum(vehicles) AS BIGINT) AS vehicles, CAST(sum(activated) AS BIGINT) AS activated, CAST(sum(totalPotentialVehicles) AS BIGINT) AS potential_vehicles
  FROM fleets GROUP BY keyAccountManager)
SELECT m.keyAccountManager, CASE WHEN regexp_replace(u.username, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','') THEN NULL ELSE u.username END AS username, clients, vehicles, activated, potential_vehicles
FROM managers m LEFT JOIN users u ON u.id = m.keyAccountManager
