-- The most recently updated calibration row per vehicle id.
SELECT vehicleId, id, calibration_filename, status, updatedAt, uploads FROM (
  SELECT *, count(*) OVER (PARTITION BY vehicleId) AS uploads,
    row_number() OVER (PARTITION BY vehicleId ORDER BY CASE WHEN updatedAt BETWEEN 0 AND 9223372036 THEN updatedAt END DESC NULLS LAST, CASE WHEN createdAt BETWEEN 0 AND 9223372036 THEN createdAt END ASC NULLS LAST, id ASC) AS rn
  FROM fuel_calibration_detail WHERE vehicleId IS NOT NULL) WHERE rn = 1
