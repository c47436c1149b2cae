-- Vehicles without a partner-8148 client record, with the reason.
SELECT e.entityId, e.clientLoginId,
  CASE WHEN EXISTS (SELECT 1 FROM client_details c WHERE c.loginId IS NOT DISTINCT FROM e.clientLoginId) THEN 'other_partner' ELSE 'no_client' END AS reason
FROM entities e
WHERE NOT EXISTS (SELECT 1 FROM (SELECT * FROM client_details WHERE partnerLoginId = 8148) c WHERE c.loginId IS NOT DISTINCT FROM e.clientLoginId)
