-- Vehicles updated strictly after 2025-01-01 00:00:00 UTC.
SELECT entityId, clientLoginId, deviceUniqueId_fk, CASE WHEN updatedAt BETWEEN 0 AND 9223372036 THEN to_timestamp(updatedAt) AT TIME ZONE 'UTC' END AS updatedAt_entity
FROM entities
WHERE CASE WHEN updatedAt BETWEEN 0 AND 9223372036 THEN to_timestamp(updatedAt) AT TIME ZONE 'UTC' END > TIMESTAMP '2025-01-01 00:00:00'
