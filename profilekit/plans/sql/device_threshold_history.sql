-- Periods of constant threshold per device.
WITH counting AS (
  SELECT uniqueid, updated_at, json_extract_string(algo_params, '$.overallThreshold') AS value
  FROM (SELECT *, CASE
    WHEN algo_params IS NULL OR NOT json_valid(algo_params) OR json_type(algo_params) <> 'OBJECT' THEN 'malformed'
    WHEN len(json_keys(algo_params)) <> len(list_distinct(json_keys(algo_params))) THEN 'repeated_key'
    WHEN json_extract(algo_params, '$.overallThreshold') IS NOT NULL AND json_type(json_extract(algo_params, '$.overallThreshold')) <> 'NULL'
         AND json_type(json_extract(algo_params, '$.overallThreshold')) NOT IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')
         AND NOT (json_type(json_extract(algo_params, '$.overallThreshold')) = 'VARCHAR' AND regexp_full_match(json_extract_string(algo_params, '$.overallThreshold'), '(?i)\s*([+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|[+-]?infinity)\s*'))
      THEN 'bad_threshold' END AS reason FROM vehicle_algo_details WHERE updated_at IS NOT NULL) WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY uniqueid, updated_at ORDER BY created_at ASC NULLS LAST, algo_params ASC) = 1),
steps AS (
  SELECT uniqueid, updated_at, CASE WHEN value IS NULL OR lower(trim(value)) = 'nan' THEN 12.0 ELSE CAST(trim(value) AS DOUBLE) END AS threshold FROM counting),
starts AS (
  SELECT * FROM steps QUALIFY lag(threshold) OVER (PARTITION BY uniqueid ORDER BY updated_at) IS DISTINCT FROM threshold)
SELECT uniqueid, updated_at AT TIME ZONE 'UTC' AS valid_from, lead(updated_at) OVER (PARTITION BY uniqueid ORDER BY updated_at) AT TIME ZONE 'UTC' AS valid_to, threshold AS overallThreshold
FROM starts
