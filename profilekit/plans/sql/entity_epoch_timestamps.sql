-- Vehicle epoch seconds as UTC instants; impossible values NULL.
SELECT entityId, CASE WHEN createdAt BETWEEN 0 AND 9223372036 THEN to_timestamp(createdAt) AT TIME ZONE 'UTC' END AS createdAt_entity, CASE WHEN updatedAt BETWEEN 0 AND 9223372036 THEN to_timestamp(updatedAt) AT TIME ZONE 'UTC' END AS updatedAt_entity,
  CASE WHEN activatedAt BETWEEN 0 AND 9223372036 THEN to_timestamp(activatedAt) AT TIME ZONE 'UTC' END AS activatedAt, CASE WHEN deactivatedAt BETWEEN 0 AND 9223372036 THEN to_timestamp(deactivatedAt) AT TIME ZONE 'UTC' END AS deactivatedAt, CASE WHEN invoiceDate BETWEEN 0 AND 9223372036 THEN to_timestamp(invoiceDate) AT TIME ZONE 'UTC' END AS invoiceDate, dateOfActivation
FROM entities
