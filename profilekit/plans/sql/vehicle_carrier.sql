-- Carrier of each vehicle through its SIM card.
SELECT e.entityId, e.simId, s.serviceProviderId, CASE WHEN regexp_replace(sp.name, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','') THEN NULL ELSE sp.name END AS service_provider_name
FROM entities e LEFT JOIN sim_details s ON s.id = e.simId LEFT JOIN service_providers sp ON sp.id = s.serviceProviderId
