-- Partner clients cleaned, with manager usernames and Asia/Kolkata local times.
SELECT c.id, c.loginId, CASE WHEN regexp_replace(c.clientName, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','') THEN NULL ELSE c.clientName END AS clientName_client, CASE WHEN regexp_replace(c.pincode, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','') THEN NULL ELSE c.pincode END AS pincode,
  CASE WHEN c.createdAt BETWEEN 0 AND 9223372036 THEN timezone('Asia/Kolkata', to_timestamp(c.createdAt)) END AS createdAt_client, CASE WHEN c.updatedAt BETWEEN 0 AND 9223372036 THEN timezone('Asia/Kolkata', to_timestamp(c.updatedAt)) END AS updatedAt_client, c.partnerLoginId,
  CASE WHEN regexp_replace(c.zone, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','') THEN NULL ELSE c.zone END AS zone, CASE WHEN regexp_replace(c.serviceType, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','') THEN NULL ELSE c.serviceType END AS serviceType, CASE WHEN regexp_replace(c.channelPartnerType, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','') THEN NULL ELSE c.channelPartnerType END AS channelPartnerType, c.totalPotentialVehicles,
  CASE WHEN regexp_replace(zm.username, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','') THEN NULL ELSE zm.username END AS zonalManager_client, CASE WHEN regexp_replace(kam.username, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','') THEN NULL ELSE kam.username END AS keyAccountManager_client
FROM (SELECT * FROM client_details WHERE partnerLoginId = 8148) c LEFT JOIN users zm ON zm.id = c.zonalManager LEFT JOIN users kam ON kam.id = c.keyAccountManager
