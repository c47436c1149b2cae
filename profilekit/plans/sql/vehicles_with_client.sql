-- Vehicles paired with their partner-8148 client records.
SELECT e.entityId, e.clientLoginId, c.id AS clientId, c.clientName AS clientName_client, c.partnerLoginId
FROM entities e JOIN (SELECT * FROM client_details WHERE partnerLoginId = 8148) c ON e.clientLoginId IS NOT DISTINCT FROM c.loginId
