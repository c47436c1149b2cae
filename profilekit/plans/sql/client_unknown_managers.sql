-- Partner clients whose manager id matches no staff user, per role.
SELECT c.id, c.loginId, 'zonal' AS role, c.zonalManager AS manager_id FROM (SELECT * FROM client_details WHERE partnerLoginId = 8148) c
WHERE c.zonalManager IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = c.zonalManager)
UNION ALL
SELECT c.id, c.loginId, 'key_account' AS role, c.keyAccountManager AS manager_id FROM (SELECT * FROM client_details WHERE partnerLoginId = 8148) c
WHERE c.keyAccountManager IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = c.keyAccountManager)
