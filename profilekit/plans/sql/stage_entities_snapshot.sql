-- The pruned vehicle snapshot with epochs as UTC instants.
SELECT entityId,
  simId,
  vehicleNumber,
  engineNumber,
  speedSensorType,
  vehicleType,
  vehicleModel,
  vehicleMake,
  CASE WHEN createdAt BETWEEN 0 AND 9223372036 THEN to_timestamp(createdAt) AT TIME ZONE 'UTC' END AS createdAt,
  CASE WHEN updatedAt BETWEEN 0 AND 9223372036 THEN to_timestamp(updatedAt) AT TIME ZONE 'UTC' END AS updatedAt,
  CASE WHEN activatedAt BETWEEN 0 AND 9223372036 THEN to_timestamp(activatedAt) AT TIME ZONE 'UTC' END AS activatedAt,
  CASE WHEN deactivatedAt BETWEEN 0 AND 9223372036 THEN to_timestamp(deactivatedAt) AT TIME ZONE 'UTC' END AS deactivatedAt,
  dateOfActivation,
  CASE WHEN invoiceDate BETWEEN 0 AND 9223372036 THEN to_timestamp(invoiceDate) AT TIME ZONE 'UTC' END AS invoiceDate,
  status,
  clientLoginId,
  deviceUniqueId_fk,
  fuelType,
  engineSpecification,
  grossVehicleWeight,
  manufacturingYear,
  vehicleSegment,
  equipmentTypeClass,
  vehicleWheeler,
  application,
  adblueCapacity,
  solutionType,
  isDualEngine,
  portedVehicle,
  dgSetType,
  constructionVehicleType,
  vehicleRegistrationNumber,
  registrationDate,
  vehicleCategoryCode,
  vehicleCategoryDescription,
  vehicleClassDescription,
  makerDescription,
  makerModel,
  bodyTypeDescription,
  emissionNormsDescription,
  numberOfAxles,
  haulageType,
  noOfWheels,
  passengervehicletype,
  transportationVehicleType,
  eon_voltage,
  eoff_voltage,
  videoTelematicsId,
  videoTelematicsType
FROM entities
