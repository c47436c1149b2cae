-- Every calibration row cleaned, with the spreadsheet flag.
SELECT id,
  vehicleId,
  CASE WHEN regexp_replace(fuelSensorType, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','') THEN NULL ELSE fuelSensorType END AS fuelSensorType,
  CASE WHEN isnan(minTankCapacity) THEN NULL ELSE minTankCapacity END AS minTankCapacity,
  CASE WHEN isnan(minValue) THEN NULL ELSE minValue END AS minValue,
  CASE WHEN isnan(maxTankCapacity) THEN NULL ELSE maxTankCapacity END AS maxTankCapacity,
  CASE WHEN isnan(maxValue) THEN NULL ELSE maxValue END AS maxValue,
  CASE WHEN regexp_replace(calibration_filename, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','') THEN NULL ELSE calibration_filename END AS calibration_filename,
  CASE WHEN suffix(calibration_filename, '.xlsx') THEN 1 ELSE 0 END AS calibration_file_encoded,
  hasSecondaryTank,
  CASE WHEN isnan(secondaryTankMaxValue) THEN NULL ELSE secondaryTankMaxValue END AS secondaryTankMaxValue,
  CASE WHEN regexp_replace(secondary_tank_calibration_filename, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','') THEN NULL ELSE secondary_tank_calibration_filename END AS secondary_tank_calibration_filename,
  CASE WHEN regexp_replace(secondaryTankFuelSensorType, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','') THEN NULL ELSE secondaryTankFuelSensorType END AS secondaryTankFuelSensorType,
  CASE WHEN isnan(secondaryTankMinCapacity) THEN NULL ELSE secondaryTankMinCapacity END AS secondaryTankMinCapacity,
  CASE WHEN isnan(secondaryTankMaxCapacity) THEN NULL ELSE secondaryTankMaxCapacity END AS secondaryTankMaxCapacity,
  useInhouseAlgo,
  CASE WHEN regexp_replace(fuelSensorAlgo, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','') THEN NULL ELSE fuelSensorAlgo END AS fuelSensorAlgo,
  CASE WHEN regexp_replace(obdAlgo, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','') THEN NULL ELSE obdAlgo END AS obdAlgo,
  CASE WHEN regexp_replace(preferedDataType, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','') THEN NULL ELSE preferedDataType END AS preferedDataType,
  CASE WHEN regexp_replace(availableDataTypes, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','') THEN NULL ELSE availableDataTypes END AS availableDataTypes,
  hasInSameTank,
  CASE WHEN regexp_replace(fuelSensorNames, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\p{Z}]+$', '', 'g') IN ('null','NULL','Null','nan','NaN','NAN','none','None','NONE','') THEN NULL ELSE fuelSensorNames END AS fuelSensorNames,
  isDualSensor
FROM fuel_calibration_detail
