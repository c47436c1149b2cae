-- Latest settings row per device key and its raw threshold.
SELECT uniqueid, updated_at AT TIME ZONE 'UTC' AS updated_at, created_at AT TIME ZONE 'UTC' AS created_at, algo_params, CASE WHEN json_type(json_extract(algo_params, '$.overallThreshold')) IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract(algo_params, '$.overallThreshold') AS DOUBLE) WHEN json_type(json_extract(algo_params, '$.overallThreshold')) = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(algo_params, '$.overallThreshold')) AS DOUBLE) END AS overallThreshold
FROM (SELECT uniqueid, updated_at, created_at, algo_params FROM (
    SELECT *, row_number() OVER (PARTITION BY uniqueid
        ORDER BY updated_at DESC NULLS LAST, created_at ASC NULLS LAST, algo_params ASC NULLS LAST) AS rn
    FROM vehicle_algo_details) WHERE rn = 1)
