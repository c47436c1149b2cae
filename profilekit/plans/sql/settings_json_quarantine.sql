-- Settings rows whose document cannot yield a threshold, with the reason.
SELECT uniqueid, updated_at AT TIME ZONE 'UTC' AS updated_at, created_at AT TIME ZONE 'UTC' AS created_at, algo_params, reason FROM (
  SELECT *, CASE
    WHEN algo_params IS NULL OR NOT json_valid(algo_params) OR json_type(algo_params) <> 'OBJECT' THEN 'malformed'
    WHEN len(json_keys(algo_params)) <> len(list_distinct(json_keys(algo_params))) THEN 'repeated_key'
    WHEN json_extract(algo_params, '$.overallThreshold') IS NOT NULL AND json_type(json_extract(algo_params, '$.overallThreshold')) <> 'NULL'
         AND json_type(json_extract(algo_params, '$.overallThreshold')) NOT IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT')
         AND NOT (json_type(json_extract(algo_params, '$.overallThreshold')) = 'VARCHAR' AND regexp_full_match(json_extract_string(algo_params, '$.overallThreshold'), '(?i)\s*([+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|[+-]?infinity)\s*'))
      THEN 'bad_threshold' END AS reason
  FROM vehicle_algo_details) WHERE reason IS NOT NULL
