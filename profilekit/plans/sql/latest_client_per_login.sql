-- The most recently updated client record per login.
SELECT loginId, id, clientName, partnerLoginId, updatedAt, records FROM (
  SELECT *, count(*) OVER (PARTITION BY loginId) AS records,
    row_number() OVER (PARTITION BY loginId ORDER BY CASE WHEN updatedAt BETWEEN 0 AND 9223372036 THEN updatedAt END DESC NULLS LAST, CASE WHEN createdAt BETWEEN 0 AND 9223372036 THEN createdAt END ASC NULLS LAST, id ASC) AS rn
  FROM client_details) WHERE rn = 1
