-- Vehicles of the partner's clients in service in each month, with arrivals and departures.
WITH months AS (
  SELECT CAST(m AS DATE) AS month, (m AT TIME ZONE 'Asia/Kolkata') AS begins, ((m + INTERVAL 1 MONTH) AT TIME ZONE 'Asia/Kolkata') AS ends
  FROM generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2026-12-01', INTERVAL 1 MONTH) t(m)),
vehicles AS (
  SELECT clientLoginId, CASE WHEN activatedAt BETWEEN 0 AND 9223372036 THEN to_timestamp(activatedAt) END AS came,
         CASE WHEN deactivatedAt BETWEEN 0 AND 9223372036 THEN to_timestamp(deactivatedAt) END AS went
  FROM entities e WHERE EXISTS (FROM client_details c WHERE c.partnerLoginId = 8148 AND c.loginId IS NOT DISTINCT FROM e.clientLoginId))
SELECT clientLoginId, month, count(*) AS vehicles, count(*) FILTER (came >= begins AND came < ends) AS started, count(*) FILTER (went >= begins AND went < ends) AS ended
FROM vehicles JOIN months ON came < ends AND (went IS NULL OR (went > begins AND went > came))
GROUP BY ALL
