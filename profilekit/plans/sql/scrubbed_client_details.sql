-- Client table with placeholder strings (after trimming Unicode whitespace) turned into NULL.
SELECT id, loginId,
  CASE WHEN regexp_replace(clientName, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','') THEN NULL ELSE clientName END AS clientName,
  CASE WHEN regexp_replace(pincode, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','') THEN NULL ELSE pincode END AS pincode,
  createdAt, updatedAt, status, partnerLoginId,
  CASE WHEN regexp_replace(zone, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','') THEN NULL ELSE zone END AS zone,
  CASE WHEN regexp_replace(serviceType, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','') THEN NULL ELSE serviceType END AS serviceType,
  CASE WHEN regexp_replace(channelPartnerType, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','') THEN NULL ELSE channelPartnerType END AS channelPartnerType,
  totalPotentialVehicles, zonalManager, keyAccountManager,
  CASE WHEN regexp_replace(channelPartnerName, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','') THEN NULL ELSE channelPartnerName END AS channelPartnerName,
  CASE WHEN regexp_replace(videoTelematicsType, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','') THEN NULL ELSE videoTelematicsType END AS videoTelematicsType
FROM client_details
