"""Declared schemas of the nine source tables of the fleet back office.

The first seven live in the operational (first) database, ``users`` and ``vehicle_algo_details``
in the second one. Epoch columns are bigint seconds since 1970-01-01 UTC; the two settings-history
timestamps are instants. Reading with these schemas instead of inferring them keeps every run's
types stable, including runs over empty tables.
"""

from __future__ import annotations

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

_TYPES = {"BIGINT": LongType(), "STRING": StringType(), "DOUBLE": DoubleType(), "TIMESTAMP": TimestampType()}


def _schema(columns: str) -> StructType:
    """A schema from ``name TYPE, name TYPE, ...`` with the four column types the sources use."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], nullable=True))
    return StructType(fields)

_DDL = {
    "entities": """
        entityId BIGINT, vehicleNumber STRING, engineNumber STRING, chassisNumber STRING,
        speedSensorType STRING, vehicleType STRING, vehicleModel STRING, vehicleMake STRING,
        createdAt BIGINT, updatedAt BIGINT, activatedAt BIGINT, deactivatedAt BIGINT,
        dateOfActivation BIGINT, invoiceDate BIGINT, status BIGINT, clientLoginId BIGINT,
        deviceUniqueId_fk STRING, simId BIGINT, fuelType STRING, engineSpecification STRING,
        grossVehicleWeight DOUBLE, manufacturingYear BIGINT, vehicleSegment STRING,
        equipmentTypeClass STRING, vehicleWheeler STRING, application STRING,
        adblueCapacity DOUBLE, solutionType STRING, isDualEngine BIGINT, zonalManager STRING,
        keyAccountManager STRING, channelPartnerName STRING, portedVehicle BIGINT,
        dgSetType STRING, constructionVehicleType STRING, vehicleRegistrationNumber STRING,
        registrationDate STRING, vehicleCategoryCode STRING, vehicleCategoryDescription STRING,
        vehicleClassDescription STRING, makerDescription STRING, makerModel STRING,
        bodyTypeDescription STRING, emissionNormsDescription STRING, numberOfAxles BIGINT,
        haulageType STRING, clientName STRING, noOfWheels BIGINT, passengervehicletype STRING,
        transportationVehicleType STRING, eon_voltage DOUBLE, eoff_voltage DOUBLE,
        videoTelematicsId STRING, videoTelematicsType STRING""",
    "client_details": """
        id BIGINT, loginId BIGINT, clientName STRING, pincode STRING, createdAt BIGINT,
        updatedAt BIGINT, status BIGINT, partnerLoginId BIGINT, zone STRING, serviceType STRING,
        channelPartnerType STRING, totalPotentialVehicles BIGINT, zonalManager BIGINT,
        keyAccountManager BIGINT, channelPartnerName STRING, videoTelematicsType STRING""",
    "sim_details": """
        id BIGINT, phoneNumber STRING, simNumber STRING, createdAt BIGINT, updatedAt BIGINT,
        status BIGINT, serviceProviderId BIGINT, ownerLoginId BIGINT""",
    "service_providers": """
        id BIGINT, name STRING, createdAt BIGINT, updatedAt BIGINT, status BIGINT""",
    "device_details": """
        id BIGINT, serial_num STRING, imei_num STRING, uniqueDeviceId STRING, createdAt BIGINT,
        updatedAt BIGINT, status BIGINT, deviceModelId BIGINT, manufacturerId BIGINT,
        ownerLoginId BIGINT""",
    "device_models": """
        id BIGINT, model_name STRING, version STRING, devicetype STRING, manufacturerId BIGINT,
        createdAt BIGINT, updatedAt BIGINT, status BIGINT""",
    "fuel_calibration_detail": """
        id BIGINT, vehicleId BIGINT, clientLoginId BIGINT, polynomialEquation STRING,
        fuelSensorType STRING, minTankCapacity DOUBLE, minValue DOUBLE, maxTankCapacity DOUBLE,
        maxValue DOUBLE, createdAt BIGINT, updatedAt BIGINT, status BIGINT,
        calibration_filename STRING, hasSecondaryTank BIGINT, secondaryTankMaxValue DOUBLE,
        secondary_tank_calibration_filename STRING, secondaryTankFuelSensorType STRING,
        secondaryTankMinCapacity DOUBLE, secondaryTankMaxCapacity DOUBLE,
        useInhouseAlgo BIGINT, fuelSensorAlgo STRING, obdAlgo STRING, preferedDataType STRING,
        availableDataTypes STRING, hasInSameTank BIGINT, fuelSensorNames STRING,
        isDualSensor BIGINT""",
    "users": "id BIGINT, username STRING",
    "vehicle_algo_details": """
        uniqueid STRING, algo_params STRING, updated_at TIMESTAMP, created_at TIMESTAMP""",
}

SCHEMAS: dict[str, StructType] = {name: _schema(columns) for name, columns in _DDL.items()}

# Tables of the first (operational) database, in the order the extract reads them.
FIRST_DATABASE_TABLES = (
    "entities",
    "client_details",
    "sim_details",
    "service_providers",
    "device_details",
    "device_models",
    "fuel_calibration_detail",
)

# Tables of the second database.
SECOND_DATABASE_TABLES = ("users", "vehicle_algo_details")

SOURCE_TABLES = FIRST_DATABASE_TABLES + SECOND_DATABASE_TABLES

# Epoch-second columns per table of the first database.
EPOCH_COLUMNS: dict[str, tuple[str, ...]] = {
    "entities": ("createdAt", "updatedAt", "activatedAt", "deactivatedAt", "invoiceDate"),
    "client_details": ("createdAt", "updatedAt"),
    "sim_details": ("createdAt", "updatedAt"),
    "service_providers": ("createdAt", "updatedAt"),
    "device_details": ("createdAt", "updatedAt"),
    "device_models": ("createdAt", "updatedAt"),
    "fuel_calibration_detail": ("createdAt", "updatedAt"),
}


def schema_of(table: str) -> StructType:
    """The declared schema of a source table."""
    try:
        return SCHEMAS[table]
    except KeyError:
        raise KeyError(f"no declared schema for table {table!r}") from None
