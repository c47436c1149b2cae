-- NaN replaced by NULL in the calibration table's double columns.
SELECT id, vehicleId, CASE WHEN isnan(minTankCapacity) THEN NULL ELSE minTankCapacity END AS minTankCapacity, CASE WHEN isnan(minValue) THEN NULL ELSE minValue END AS minValue, CASE WHEN isnan(maxTankCapacity) THEN NULL ELSE maxTankCapacity END AS maxTankCapacity, CASE WHEN isnan(maxValue) THEN NULL ELSE maxValue END AS maxValue, CASE WHEN isnan(secondaryTankMaxValue) THEN NULL ELSE secondaryTankMaxValue END AS secondaryTankMaxValue, CASE WHEN isnan(secondaryTankMinCapacity) THEN NULL ELSE secondaryTankMinCapacity END AS secondaryTankMinCapacity, CASE WHEN isnan(secondaryTankMaxCapacity) THEN NULL ELSE secondaryTankMaxCapacity END AS secondaryTankMaxCapacity
FROM fuel_calibration_detail
