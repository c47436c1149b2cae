-- The most recently updated registration per device key.
SELECT uniqueDeviceId, id, deviceModelId, status, registrations FROM (
  SELECT *, count(*) OVER (PARTITION BY uniqueDeviceId) AS registrations,
    row_number() OVER (PARTITION BY uniqueDeviceId ORDER BY CASE WHEN updatedAt BETWEEN 0 AND 9223372036 THEN updatedAt END DESC NULLS LAST, CASE WHEN createdAt BETWEEN 0 AND 9223372036 THEN createdAt END ASC NULLS LAST, id ASC) AS rn
  FROM device_details) WHERE rn = 1
