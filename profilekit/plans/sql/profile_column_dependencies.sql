-- Column pairs of which no value of the first goes with two of the second.
WITH numbered AS (
  SELECT row_number() OVER () AS r, CAST(COLUMNS(* EXCLUDE (created_at, updated_at)) AS VARCHAR) FROM vehicle_profile_later),
cells AS (FROM numbered UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (r))))),
coded AS (SELECT r, name, dense_rank() OVER (PARTITION BY name ORDER BY value) AS code FROM cells),
groups AS (
  SELECT a.name AS determinant, b.name AS dependent, a.code, count(*) AS n, min(b.code) = max(b.code) AS constant
  FROM coded a JOIN coded b USING (r) WHERE a.name <> b.name GROUP BY ALL)
SELECT determinant, dependent, count(*) FILTER (n > 1) AS repeated_values FROM groups GROUP BY ALL HAVING bool_and(constant)
