-- Nulls, zeros and unconvertible values per epoch column of the first database.
SELECT 'entities' AS table_name, 'createdAt' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE createdAt IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE createdAt = 0) AS BIGINT) AS zero_values, CAST(count(*) FILTER (WHERE createdAt < 0 OR createdAt > 9223372036) AS BIGINT) AS out_of_range FROM entities
UNION ALL SELECT 'entities' AS table_name, 'updatedAt' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE updatedAt IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE updatedAt = 0) AS BIGINT) AS zero_values, CAST(count(*) FILTER (WHERE updatedAt < 0 OR updatedAt > 9223372036) AS BIGINT) AS out_of_range FROM entities
UNION ALL SELECT 'entities' AS table_name, 'activatedAt' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE activatedAt IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE activatedAt = 0) AS BIGINT) AS zero_values, CAST(count(*) FILTER (WHERE activatedAt < 0 OR activatedAt > 9223372036) AS BIGINT) AS out_of_range FROM entities
UNION ALL SELECT 'entities' AS table_name, 'deactivatedAt' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE deactivatedAt IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE deactivatedAt = 0) AS BIGINT) AS zero_values, CAST(count(*) FILTER (WHERE deactivatedAt < 0 OR deactivatedAt > 9223372036) AS BIGINT) AS out_of_range FROM entities
UNION ALL SELECT 'entities' AS table_name, 'invoiceDate' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE invoiceDate IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE invoiceDate = 0) AS BIGINT) AS zero_values, CAST(count(*) FILTER (WHERE invoiceDate < 0 OR invoiceDate > 9223372036) AS BIGINT) AS out_of_range FROM entities
UNION ALL SELECT 'client_details' AS table_name, 'createdAt' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE createdAt IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE createdAt = 0) AS BIGINT) AS zero_values, CAST(count(*) FILTER (WHERE createdAt < 0 OR createdAt > 9223372036) AS BIGINT) AS out_of_range FROM client_details
UNION ALL SELECT 'client_details' AS table_name, 'updatedAt' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE updatedAt IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE updatedAt = 0) AS BIGINT) AS zero_values, CAST(count(*) FILTER (WHERE updatedAt < 0 OR updatedAt > 9223372036) AS BIGINT) AS out_of_range FROM client_details
UNION ALL SELECT 'sim_details' AS table_name, 'createdAt' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE createdAt IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE createdAt = 0) AS BIGINT) AS zero_values, CAST(count(*) FILTER (WHERE createdAt < 0 OR createdAt > 9223372036) AS BIGINT) AS out_of_range FROM sim_details
UNION ALL SELECT 'sim_details' AS table_name, 'updatedAt' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE updatedAt IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE updatedAt = 0) AS BIGINT) AS zero_values, CAST(count(*) FILTER (WHERE updatedAt < 0 OR updatedAt > 9223372036) AS BIGINT) AS out_of_range FROM sim_details
UNION ALL SELECT 'service_providers' AS table_name, 'createdAt' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE createdAt IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE createdAt = 0) AS BIGINT) AS zero_values, CAST(count(*) FILTER (WHERE createdAt < 0 OR createdAt > 9223372036) AS BIGINT) AS out_of_range FROM service_providers
UNION ALL SELECT 'service_providers' AS table_name, 'updatedAt' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE updatedAt IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE updatedAt = 0) AS BIGINT) AS zero_values, CAST(count(*) FILTER (WHERE updatedAt < 0 OR updatedAt > 9223372036) AS BIGINT) AS out_of_range FROM service_providers
UNION ALL SELECT 'device_details' AS table_name, 'createdAt' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE createdAt IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE createdAt = 0) AS BIGINT) AS zero_values, CAST(count(*) FILTER (WHERE createdAt < 0 OR createdAt > 9223372036) AS BIGINT) AS out_of_range FROM device_details
UNION ALL SELECT 'device_details' AS table_name, 'updatedAt' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE updatedAt IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE updatedAt = 0) AS BIGINT) AS zero_values, CAST(count(*) FILTER (WHERE updatedAt < 0 OR updatedAt > 9223372036) AS BIGINT) AS out_of_range FROM device_details
UNION ALL SELECT 'device_models' AS table_name, 'createdAt' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE createdAt IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE createdAt = 0) AS BIGINT) AS zero_values, CAST(count(*) FILTER (WHERE createdAt < 0 OR createdAt > 9223372036) AS BIGINT) AS out_of_range FROM device_models
UNION ALL SELECT 'device_models' AS table_name, 'updatedAt' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE updatedAt IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE updatedAt = 0) AS BIGINT) AS zero_values, CAST(count(*) FILTER (WHERE updatedAt < 0 OR updatedAt > 9223372036) AS BIGINT) AS out_of_range FROM device_models
UNION ALL SELECT 'fuel_calibration_detail' AS table_name, 'createdAt' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE createdAt IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE createdAt = 0) AS BIGINT) AS zero_values, CAST(count(*) FILTER (WHERE createdAt < 0 OR createdAt > 9223372036) AS BIGINT) AS out_of_range FROM fuel_calibration_detail
UNION ALL SELECT 'fuel_calibration_detail' AS table_name, 'updatedAt' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE updatedAt IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE updatedAt = 0) AS BIGINT) AS zero_values, CAST(count(*) FILTER (WHERE updatedAt < 0 OR updatedAt > 9223372036) AS BIGINT) AS out_of_range FROM fuel_calibration_detail
