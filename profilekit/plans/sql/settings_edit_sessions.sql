-- Sittings: edits of a device of which none is more than 30 minutes after the one before.
WITH edits AS (SELECT DISTINCT uniqueid, updated_at, created_at, algo_params FROM vehicle_algo_details WHERE updated_at IS NOT NULL),
marked AS (
  SELECT *, coalesce(updated_at - lag(updated_at) OVER (PARTITION BY uniqueid ORDER BY updated_at) > INTERVAL 30 MINUTE, true) AS opens FROM edits),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY uniqueid ORDER BY updated_at) AS sitting FROM marked)
SELECT uniqueid, min(updated_at) AS started_at, max(updated_at) AS ended_at, count(*) AS edits, count(DISTINCT algo_params) AS versions
FROM numbered GROUP BY uniqueid, sitting
