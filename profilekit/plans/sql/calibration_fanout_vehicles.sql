-- Vehicles with two or more calibration rows.
SELECT e.entityId, f.calibration_rows, f.xlsx_rows FROM entities e JOIN (
  SELECT vehicleId, count(*) AS calibration_rows, count(*) FILTER (WHERE suffix(calibration_filename, '.xlsx')) AS xlsx_rows
  FROM fuel_calibration_detail GROUP BY vehicleId HAVING count(*) >= 2) f ON f.vehicleId = e.entityId
