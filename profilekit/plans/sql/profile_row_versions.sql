-- Rows of the two published profiles with the times they were valid from and until.
WITH stamps AS (SELECT (SELECT max(created_at) FROM vehicle_profile_earlier) AS first, (SELECT max(created_at) FROM vehicle_profile_later) AS second),
rows AS (
  SELECT 0 AS late, * EXCLUDE (created_at, updated_at) FROM vehicle_profile_earlier
  UNION ALL BY NAME SELECT 1 AS late, * EXCLUDE (created_at, updated_at) FROM vehicle_profile_later),
counted AS (SELECT * EXCLUDE (late), count(*) FILTER (late = 0) AS before, count(*) FILTER (late = 1) AS after FROM rows GROUP BY ALL)
SELECT entityId, first AS valid_from, CASE WHEN before <> after THEN second END AS valid_to, before AS copies, * EXCLUDE (entityId, before, after, first, second)
FROM counted, stamps WHERE before > 0
UNION ALL
SELECT entityId, second AS valid_from, NULL AS valid_to, after AS copies, * EXCLUDE (entityId, before, after, first, second)
FROM counted, stamps WHERE after > 0 AND before <> after
