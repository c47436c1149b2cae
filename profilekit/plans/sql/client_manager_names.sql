-- Partner clients with manager ids replaced by cleaned usernames.
SELECT c.id, c.loginId, CASE WHEN regexp_replace(zm.username, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','') THEN NULL ELSE zm.username END AS zonalManager_client, CASE WHEN regexp_replace(kam.username, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','') THEN NULL ELSE kam.username END AS keyAccountManager_client
FROM (SELECT * FROM client_details WHERE partnerLoginId = 8148) c LEFT JOIN users zm ON zm.id = c.zonalManager LEFT JOIN users kam ON kam.id = c.keyAccountManager
