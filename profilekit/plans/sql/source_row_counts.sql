-- Rows fetched per source; the client table counts partner rows only.
SELECT 'entities' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM entities
UNION ALL SELECT 'client_details' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM client_details WHERE partnerLoginId = 8148
UNION ALL SELECT 'sim_details' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM sim_details
UNION ALL SELECT 'service_providers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM service_providers
UNION ALL SELECT 'device_details' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM device_details
UNION ALL SELECT 'device_models' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM device_models
UNION ALL SELECT 'fuel_calibration_detail' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM fuel_calibration_detail
UNION ALL SELECT 'users' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM users
UNION ALL SELECT 'vehicle_algo_details' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM vehicle_algo_details
