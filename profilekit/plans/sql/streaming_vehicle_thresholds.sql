-- Final state of the streamed vehicle thresholds: the same as the batch vehicle thresholds.
SELECT e.entityId, e.deviceUniqueId_fk,
  CASE WHEN l.found IS NULL THEN 12.0 ELSE CASE WHEN CASE WHEN json_type(json_extract(l.algo_params, '$.overallThreshold')) IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract(l.algo_params, '$.overallThreshold') AS DOUBLE) WHEN json_type(json_extract(l.algo_params, '$.overallThreshold')) = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(l.algo_params, '$.overallThreshold')) AS DOUBLE) END IS NULL OR isnan(CASE WHEN json_type(json_extract(l.algo_params, '$.overallThreshold')) IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract(l.algo_params, '$.overallThreshold') AS DOUBLE) WHEN json_type(json_extract(l.algo_params, '$.overallThreshold')) = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(l.algo_params, '$.overallThreshold')) AS DOUBLE) END) THEN 12.0 ELSE CASE WHEN json_type(json_extract(l.algo_params, '$.overallThreshold')) IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract(l.algo_params, '$.overallThreshold') AS DOUBLE) WHEN json_type(json_extract(l.algo_params, '$.overallThreshold')) = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(l.algo_params, '$.overallThreshold')) AS DOUBLE) END END END AS overallThreshold,
  coalesce(l.found, false) AS has_settings
FROM entities e LEFT JOIN (SELECT *, true AS found FROM (SELECT uniqueid, updated_at, created_at, algo_params FROM (
    SELECT *, row_number() OVER (PARTITION BY uniqueid
        ORDER BY updated_at DESC NULLS LAST, created_at ASC NULLS LAST, algo_params ASC NULLS LAST) AS rn
    FROM vehicle_algo_details) WHERE rn = 1)) l ON e.deviceUniqueId_fk IS NOT DISTINCT FROM l.uniqueid
