-- Vehicles joined to partner clients keeping both sides' clashing columns.
SELECT e.entityId, c.id AS clientId, e.status, c.status AS status_client, e.createdAt, c.createdAt AS createdAt_client, e.updatedAt, c.updatedAt AS updatedAt_client
FROM entities e JOIN (SELECT * FROM client_details WHERE partnerLoginId = 8148) c ON e.clientLoginId IS NOT DISTINCT FROM c.loginId
