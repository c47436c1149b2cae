-- Per profile row, the client record, calibration row and device registration that produced it.
SELECT e.entityId, c.id AS clientId, f.id AS fuelCalibrationId, d.id AS deviceId
FROM entities e
JOIN client_details c ON c.partnerLoginId = 8148 AND e.clientLoginId IS NOT DISTINCT FROM c.loginId
LEFT JOIN fuel_calibration_detail f ON f.vehicleId = e.entityId
LEFT JOIN device_details d ON e.deviceUniqueId_fk IS NOT DISTINCT FROM d.uniqueDeviceId
