-- Nulls and placeholder strings per string column of the nine sources.
SELECT 'entities' AS table_name, 'vehicleNumber' AS column_name, CAST(count(*) FILTER (WHERE vehicleNumber IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(vehicleNumber, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM entities
UNION ALL SELECT 'entities' AS table_name, 'engineNumber' AS column_name, CAST(count(*) FILTER (WHERE engineNumber IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(engineNumber, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM entities
UNION ALL SELECT 'entities' AS table_name, 'chassisNumber' AS column_name, CAST(count(*) FILTER (WHERE chassisNumber IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(chassisNumber, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM entities
UNION ALL SELECT 'entities' AS table_name, 'speedSensorType' AS column_name, CAST(count(*) FILTER (WHERE speedSensorType IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(speedSensorType, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM entities
UNION ALL SELECT 'entities' AS table_name, 'vehicleType' AS column_name, CAST(count(*) FILTER (WHERE vehicleType IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(vehicleType, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM entities
UNION ALL SELECT 'entities' AS table_name, 'vehicleModel' AS column_name, CAST(count(*) FILTER (WHERE vehicleModel IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(vehicleModel, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM entities
UNION ALL SELECT 'entities' AS table_name, 'vehicleMake' AS column_name, CAST(count(*) FILTER (WHERE vehicleMake IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(vehicleMake, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM entities
UNION ALL SELECT 'entities' AS table_name, 'deviceUniqueId_fk' AS column_name, CAST(count(*) FILTER (WHERE deviceUniqueId_fk IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(deviceUniqueId_fk, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM entities
UNION ALL SELECT 'entities' AS table_name, 'fuelType' AS column_name, CAST(count(*) FILTER (WHERE fuelType IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(fuelType, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM entities
UNION ALL SELECT 'entities' AS table_name, 'engineSpecification' AS column_name, CAST(count(*) FILTER (WHERE engineSpecification IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(engineSpecification, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM entities
UNION ALL SELECT 'entities' AS table_name, 'vehicleSegment' AS column_name, CAST(count(*) FILTER (WHERE vehicleSegment IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(vehicleSegment, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM entities
UNION ALL SELECT 'entities' AS table_name, 'equipmentTypeClass' AS column_name, CAST(count(*) FILTER (WHERE equipmentTypeClass IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(equipmentTypeClass, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM entities
UNION ALL SELECT 'entities' AS table_name, 'vehicleWheeler' AS column_name, CAST(count(*) FILTER (WHERE vehicleWheeler IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(vehicleWheeler, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM entities
UNION ALL SELECT 'entities' AS table_name, 'application' AS column_name, CAST(count(*) FILTER (WHERE application IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(application, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM entities
UNION ALL SELECT 'entities' AS table_name, 'solutionType' AS column_name, CAST(count(*) FILTER (WHERE solutionType IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(solutionType, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM entities
UNION ALL SELECT 'entities' AS table_name, 'zonalManager' AS column_name, CAST(count(*) FILTER (WHERE zonalManager IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(zonalManager, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM entities
UNION ALL SELECT 'entities' AS table_name, 'keyAccountManager' AS column_name, CAST(count(*) FILTER (WHERE keyAccountManager IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(keyAccountManager, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM entities
UNION ALL SELECT 'entities' AS table_name, 'channelPartnerName' AS column_name, CAST(count(*) FILTER (WHERE channelPartnerName IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(channelPartnerName, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM entities
UNION ALL SELECT 'entities' AS table_name, 'dgSetType' AS column_name, CAST(count(*) FILTER (WHERE dgSetType IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(dgSetType, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM entities
UNION ALL SELECT 'entities' AS table_name, 'constructionVehicleType' AS column_name, CAST(count(*) FILTER (WHERE constructionVehicleType IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(constructionVehicleType, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM entities
UNION ALL SELECT 'entities' AS table_name, 'vehicleRegistrationNumber' AS column_name, CAST(count(*) FILTER (WHERE vehicleRegistrationNumber IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(vehicleRegistrationNumber, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM entities
UNION ALL SELECT 'entities' AS table_name, 'registrationDate' AS column_name, CAST(count(*) FILTER (WHERE registrationDate IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(registrationDate, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM entities
UNION ALL SELECT 'entities' AS table_name, 'vehicleCategoryCode' AS column_name, CAST(count(*) FILTER (WHERE vehicleCategoryCode IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(vehicleCategoryCode, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM entities
UNION ALL SELECT 'entities' AS table_name, 'vehicleCategoryDescription' AS column_name, CAST(count(*) FILTER (WHERE vehicleCategoryDescription IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(vehicleCategoryDescription, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM entities
UNION ALL SELECT 'entities' AS table_name, 'vehicleClassDescription' AS column_name, CAST(count(*) FILTER (WHERE vehicleClassDescription IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(vehicleClassDescription, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM entities
UNION ALL SELECT 'entities' AS table_name, 'makerDescription' AS column_name, CAST(count(*) FILTER (WHERE makerDescription IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(makerDescription, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM entities
UNION ALL SELECT 'entities' AS table_name, 'makerModel' AS column_name, CAST(count(*) FILTER (WHERE makerModel IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(makerModel, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM entities
UNION ALL SELECT 'entities' AS table_name, 'bodyTypeDescription' AS column_name, CAST(count(*) FILTER (WHERE bodyTypeDescription IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(bodyTypeDescription, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM entities
UNION ALL SELECT 'entities' AS table_name, 'emissionNormsDescription' AS column_name, CAST(count(*) FILTER (WHERE emissionNormsDescription IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(emissionNormsDescription, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM entities
UNION ALL SELECT 'entities' AS table_name, 'haulageType' AS column_name, CAST(count(*) FILTER (WHERE haulageType IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(haulageType, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM entities
UNION ALL SELECT 'entities' AS table_name, 'clientName' AS column_name, CAST(count(*) FILTER (WHERE clientName IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(clientName, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM entities
UNION ALL SELECT 'entities' AS table_name, 'passengervehicletype' AS column_name, CAST(count(*) FILTER (WHERE passengervehicletype IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(passengervehicletype, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM entities
UNION ALL SELECT 'entities' AS table_name, 'transportationVehicleType' AS column_name, CAST(count(*) FILTER (WHERE transportationVehicleType IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(transportationVehicleType, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM entities
UNION ALL SELECT 'entities' AS table_name, 'videoTelematicsId' AS column_name, CAST(count(*) FILTER (WHERE videoTelematicsId IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(videoTelematicsId, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM entities
UNION ALL SELECT 'entities' AS table_name, 'videoTelematicsType' AS column_name, CAST(count(*) FILTER (WHERE videoTelematicsType IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(videoTelematicsType, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM entities
UNION ALL SELECT 'client_details' AS table_name, 'clientName' AS column_name, CAST(count(*) FILTER (WHERE clientName IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(clientName, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM client_details
UNION ALL SELECT 'client_details' AS table_name, 'pincode' AS column_name, CAST(count(*) FILTER (WHERE pincode IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(pincode, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM client_details
UNION ALL SELECT 'client_details' AS table_name, 'zone' AS column_name, CAST(count(*) FILTER (WHERE zone IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(zone, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM client_details
UNION ALL SELECT 'client_details' AS table_name, 'serviceType' AS column_name, CAST(count(*) FILTER (WHERE serviceType IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(serviceType, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM client_details
UNION ALL SELECT 'client_details' AS table_name, 'channelPartnerType' AS column_name, CAST(count(*) FILTER (WHERE channelPartnerType IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(channelPartnerType, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM client_details
UNION ALL SELECT 'client_details' AS table_name, 'channelPartnerName' AS column_name, CAST(count(*) FILTER (WHERE channelPartnerName IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(channelPartnerName, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM client_details
UNION ALL SELECT 'client_details' AS table_name, 'videoTelematicsType' AS column_name, CAST(count(*) FILTER (WHERE videoTelematicsType IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(videoTelematicsType, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM client_details
UNION ALL SELECT 'sim_details' AS table_name, 'phoneNumber' AS column_name, CAST(count(*) FILTER (WHERE phoneNumber IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(phoneNumber, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM sim_details
UNION ALL SELECT 'sim_details' AS table_name, 'simNumber' AS column_name, CAST(count(*) FILTER (WHERE simNumber IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(simNumber, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM sim_details
UNION ALL SELECT 'service_providers' AS table_name, 'name' AS column_name, CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(name, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM service_providers
UNION ALL SELECT 'device_details' AS table_name, 'serial_num' AS column_name, CAST(count(*) FILTER (WHERE serial_num IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(serial_num, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM device_details
UNION ALL SELECT 'device_details' AS table_name, 'imei_num' AS column_name, CAST(count(*) FILTER (WHERE imei_num IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(imei_num, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM device_details
UNION ALL SELECT 'device_details' AS table_name, 'uniqueDeviceId' AS column_name, CAST(count(*) FILTER (WHERE uniqueDeviceId IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(uniqueDeviceId, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM device_details
UNION ALL SELECT 'device_models' AS table_name, 'model_name' AS column_name, CAST(count(*) FILTER (WHERE model_name IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(model_name, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM device_models
UNION ALL SELECT 'device_models' AS table_name, 'version' AS column_name, CAST(count(*) FILTER (WHERE version IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(version, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM device_models
UNION ALL SELECT 'device_models' AS table_name, 'devicetype' AS column_name, CAST(count(*) FILTER (WHERE devicetype IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(devicetype, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM device_models
UNION ALL SELECT 'fuel_calibration_detail' AS table_name, 'polynomialEquation' AS column_name, CAST(count(*) FILTER (WHERE polynomialEquation IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(polynomialEquation, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM fuel_calibration_detail
UNION ALL SELECT 'fuel_calibration_detail' AS table_name, 'fuelSensorType' AS column_name, CAST(count(*) FILTER (WHERE fuelSensorType IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(fuelSensorType, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM fuel_calibration_detail
UNION ALL SELECT 'fuel_calibration_detail' AS table_name, 'calibration_filename' AS column_name, CAST(count(*) FILTER (WHERE calibration_filename IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(calibration_filename, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM fuel_calibration_detail
UNION ALL SELECT 'fuel_calibration_detail' AS table_name, 'secondary_tank_calibration_filename' AS column_name, CAST(count(*) FILTER (WHERE secondary_tank_calibration_filename IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(secondary_tank_calibration_filename, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM fuel_calibration_detail
UNION ALL SELECT 'fuel_calibration_detail' AS table_name, 'secondaryTankFuelSensorType' AS column_name, CAST(count(*) FILTER (WHERE secondaryTankFuelSensorType IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(secondaryTankFuelSensorType, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM fuel_calibration_detail
UNION ALL SELECT 'fuel_calibration_detail' AS table_name, 'fuelSensorAlgo' AS column_name, CAST(count(*) FILTER (WHERE fuelSensorAlgo IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(fuelSensorAlgo, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM fuel_calibration_detail
UNION ALL SELECT 'fuel_calibration_detail' AS table_name, 'obdAlgo' AS column_name, CAST(count(*) FILTER (WHERE obdAlgo IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(obdAlgo, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM fuel_calibration_detail
UNION ALL SELECT 'fuel_calibration_detail' AS table_name, 'preferedDataType' AS column_name, CAST(count(*) FILTER (WHERE preferedDataType IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(preferedDataType, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM fuel_calibration_detail
UNION ALL SELECT 'fuel_calibration_detail' AS table_name, 'availableDataTypes' AS column_name, CAST(count(*) FILTER (WHERE availableDataTypes IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(availableDataTypes, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM fuel_calibration_detail
UNION ALL SELECT 'fuel_calibration_detail' AS table_name, 'fuelSensorNames' AS column_name, CAST(count(*) FILTER (WHERE fuelSensorNames IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(fuelSensorNames, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM fuel_calibration_detail
UNION ALL SELECT 'users' AS table_name, 'username' AS column_name, CAST(count(*) FILTER (WHERE username IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(username, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM users
UNION ALL SELECT 'vehicle_algo_details' AS table_name, 'uniqueid' AS column_name, CAST(count(*) FILTER (WHERE uniqueid IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(uniqueid, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM vehicle_algo_details
UNION ALL SELECT 'vehicle_algo_details' AS table_name, 'algo_params' AS column_name, CAST(count(*) FILTER (WHERE algo_params IS NULL) AS BIGINT) AS null_values, CAST(count(*) FILTER (WHERE regexp_replace(algo_params, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','')) AS BIGINT) AS placeholder_values FROM vehicle_algo_details
