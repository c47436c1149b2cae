-- Client records of partner 8148.
SELECT id, loginId, clientName, partnerLoginId, status FROM client_details WHERE partnerLoginId = 8148
