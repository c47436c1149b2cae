-- Every profile column's nulls, new and gone values, and moved shares between two refreshes.
WITH both_profiles AS (
  SELECT 0 AS late, CAST(COLUMNS(* EXCLUDE (created_at, updated_at)) AS VARCHAR) FROM vehicle_profile_earlier
  UNION ALL BY NAME SELECT 1 AS late, CAST(COLUMNS(* EXCLUDE (created_at, updated_at)) AS VARCHAR) FROM vehicle_profile_later),
cells AS (FROM both_profiles UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (late))))),
counted AS (
  SELECT column_name, value, count(*) FILTER (late = 0) AS before, count(*) FILTER (late = 1) AS after FROM cells GROUP BY ALL)
SELECT column_name, coalesce(sum(before) FILTER (value IS NULL), 0)::BIGINT AS nulls_earlier, coalesce(sum(after) FILTER (value IS NULL), 0)::BIGINT AS nulls_later,
       count(*) FILTER (value IS NOT NULL AND before = 0) AS new_values, count(*) FILTER (value IS NOT NULL AND after = 0) AS gone_values,
       sum(abs(before / (SELECT count(*) FROM vehicle_profile_earlier) - after / (SELECT count(*) FROM vehicle_profile_later))) / 2 AS drift
FROM counted GROUP BY column_name
