-- Every device registration with its model name and type.
SELECT d.id, d.uniqueDeviceId, d.deviceModelId, m.model_name, m.devicetype
FROM device_details d LEFT JOIN device_models m ON m.id = d.deviceModelId
