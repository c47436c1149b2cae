-- Device keys registered twice or more, with the vehicles they multiply.
SELECT d.uniqueDeviceId, d.registrations, CAST(coalesce(v.vehicles, 0) AS BIGINT) AS vehicles FROM (
  SELECT uniqueDeviceId, count(*) AS registrations FROM device_details GROUP BY uniqueDeviceId HAVING count(*) >= 2) d
LEFT JOIN (SELECT deviceUniqueId_fk, count(*) AS vehicles FROM entities GROUP BY deviceUniqueId_fk) v
  ON d.uniqueDeviceId IS NOT DISTINCT FROM v.deviceUniqueId_fk
