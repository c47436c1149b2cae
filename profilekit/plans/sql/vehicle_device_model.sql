-- Each vehicle with the registrations of its device key and their model.
SELECT e.entityId, e.deviceUniqueId_fk, d.id AS deviceId, m.model_name, m.devicetype
FROM entities e LEFT JOIN device_details d ON e.deviceUniqueId_fk IS NOT DISTINCT FROM d.uniqueDeviceId
LEFT JOIN device_models m ON m.id = d.deviceModelId
