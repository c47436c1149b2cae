-- Devices whose current settings row is a year or more older than the newest settings update.
WITH latest AS (
  SELECT uniqueid, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY uniqueid
        ORDER BY updated_at DESC NULLS LAST, created_at ASC NULLS LAST, algo_params ASC NULLS LAST) AS rn
    FROM vehicle_algo_details) WHERE rn = 1 AND uniqueid IS NOT NULL
), as_of AS (SELECT max(epoch_us(updated_at)) AS m FROM vehicle_algo_details),
aged AS (
  SELECT l.uniqueid, l.updated_at, CAST(floor((a.m - epoch_us(l.updated_at)) / 86400000000) AS BIGINT) AS age_days
  FROM latest l, as_of a
)
SELECT g.uniqueid, g.updated_at AT TIME ZONE 'UTC' AS updated_at, g.age_days, CAST(coalesce(v.vehicles, 0) AS BIGINT) AS vehicles
FROM aged g
LEFT JOIN (SELECT deviceUniqueId_fk, count(*) AS vehicles FROM entities WHERE deviceUniqueId_fk IS NOT NULL GROUP BY deviceUniqueId_fk) v
  ON v.deviceUniqueId_fk = g.uniqueid
WHERE g.updated_at IS NULL OR g.age_days >= 365
