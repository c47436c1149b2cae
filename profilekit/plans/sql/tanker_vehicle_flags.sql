-- Fuel-tanker flag: the fitted device is on the tanker device list.
SELECT entityId, deviceUniqueId_fk, coalesce(deviceUniqueId_fk IN ('dv_880000000000100', 'dv_880000000000137', 'dv_880000000000174', 'dv_880000000000211', 'dv_880000000000248', 'dv_880000000000285', 'dv_880000000000322', 'dv_880000000000359', 'dv_880000000000396', 'dv_880000000000433'), false) AS is_bowser_vehicle
FROM entities
