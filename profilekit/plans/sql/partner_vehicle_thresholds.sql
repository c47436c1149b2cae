-- Partner vehicles with client name, status label and current threshold.
SELECT e.entityId, e.clientLoginId, CASE WHEN regexp_replace(c.clientName, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','') THEN NULL ELSE c.clientName END AS clientName_client,
  CASE e.status WHEN 1 THEN 'Activated' WHEN 0 THEN 'Deactivated' WHEN 4 THEN 'UAT' END AS status,
  CASE WHEN l.found IS NULL THEN 12.0 ELSE CASE WHEN CASE WHEN json_type(json_extract(l.algo_params, '$.overallThreshold')) IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract(l.algo_params, '$.overallThreshold') AS DOUBLE) WHEN json_type(json_extract(l.algo_params, '$.overallThreshold')) = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(l.algo_params, '$.overallThreshold')) AS DOUBLE) END IS NULL OR isnan(CASE WHEN json_type(json_extract(l.algo_params, '$.overallThreshold')) IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract(l.algo_params, '$.overallThreshold') AS DOUBLE) WHEN json_type(json_extract(l.algo_params, '$.overallThreshold')) = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(l.algo_params, '$.overallThreshold')) AS DOUBLE) END) THEN 12.0 ELSE CASE WHEN json_type(json_extract(l.algo_params, '$.overallThreshold')) IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract(l.algo_params, '$.overallThreshold') AS DOUBLE) WHEN json_type(json_extract(l.algo_params, '$.overallThreshold')) = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(l.algo_params, '$.overallThreshold')) AS DOUBLE) END END END AS overallThreshold
FROM entities e JOIN (SELECT * FROM client_details WHERE partnerLoginId = 8148) c ON e.clientLoginId IS NOT DISTINCT FROM c.loginId
LEFT JOIN (SELECT *, true AS found FROM (SELECT uniqueid, updated_at, created_at, algo_params FROM (
    SELECT *, row_number() OVER (PARTITION BY uniqueid
        ORDER BY updated_at DESC NULLS LAST, created_at ASC NULLS LAST, algo_params ASC NULLS LAST) AS rn
    FROM vehicle_algo_details) WHERE rn = 1)) l ON e.deviceUniqueId_fk IS NOT DISTINCT FROM l.uniqueid
