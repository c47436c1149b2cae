-- Every calibration row of each vehicle with the spreadsheet flag.
SELECT e.entityId, f.id AS fuelCalibrationId, f.calibration_filename,
  CASE WHEN suffix(f.calibration_filename, '.xlsx') THEN 1 ELSE 0 END AS calibration_file_encoded, CASE WHEN isnan(f.maxTankCapacity) THEN NULL ELSE f.maxTankCapacity END AS maxTankCapacity
FROM entities e LEFT JOIN fuel_calibration_detail f ON f.vehicleId = e.entityId
