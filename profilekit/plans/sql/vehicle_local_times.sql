-- Vehicle and partner-client timestamps as Asia/Kolkata wall-clock time.
SELECT e.entityId, c.id AS clientId, CASE WHEN e.createdAt BETWEEN 0 AND 9223372036 THEN timezone('Asia/Kolkata', to_timestamp(e.createdAt)) END AS createdAt_entity, CASE WHEN e.updatedAt BETWEEN 0 AND 9223372036 THEN timezone('Asia/Kolkata', to_timestamp(e.updatedAt)) END AS updatedAt_entity,
  CASE WHEN e.activatedAt BETWEEN 0 AND 9223372036 THEN timezone('Asia/Kolkata', to_timestamp(e.activatedAt)) END AS activatedAt, CASE WHEN e.deactivatedAt BETWEEN 0 AND 9223372036 THEN timezone('Asia/Kolkata', to_timestamp(e.deactivatedAt)) END AS deactivatedAt, CASE WHEN e.invoiceDate BETWEEN 0 AND 9223372036 THEN timezone('Asia/Kolkata', to_timestamp(e.invoiceDate)) END AS invoiceDate,
  CASE WHEN c.createdAt BETWEEN 0 AND 9223372036 THEN timezone('Asia/Kolkata', to_timestamp(c.createdAt)) END AS createdAt_client, CASE WHEN c.updatedAt BETWEEN 0 AND 9223372036 THEN timezone('Asia/Kolkata', to_timestamp(c.updatedAt)) END AS updatedAt_client
FROM entities e LEFT JOIN (SELECT * FROM client_details WHERE partnerLoginId = 8148) c ON e.clientLoginId IS NOT DISTINCT FROM c.loginId
