"""The vehicle profile: nine source tables joined into one cleaned, denormalised row set.

Plan shape. Only vehicles of the partner's clients are looked up. Each lookup (client,
carrier, device and settings) is resolved on a narrow bridge of vehicle keys, re-keyed by
``entityId``, and all bridges are joined to the vehicle rows in a single stage that shares the
``entityId`` partitioning. Skewed keys (one large fleet, null or shared device keys) meet
joins whose hot partitions adaptive execution can split.

Semantics. The client join is inner, all others are left joins; none deduplicates, so a login
with two client records or a vehicle with several calibrations or device registrations yields
several rows. Null client and device keys match null keys. Each source row is cleaned once, before
it is joined: derived values (spreadsheet flag, canonical maker, threshold) are computed from raw
values, then every placeholder string and NaN becomes null. Join keys are compared raw.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from profilekit.functions.codes import (
    DEFAULT_THRESHOLD,
    STATUS_LABELS,
    fill_default,
    map_codes,
    member_flag,
    suffix_flag,
    to_long_strict,
)
from profilekit.functions.documents import with_document_number
from profilekit.functions.names import MAKER_RULES, NOISE_WORDS, MakerRule, with_canonical_maker
from profilekit.functions.nulls import PLACEHOLDERS, scrub_nulls
from profilekit.functions.times import epoch_to_local, epoch_to_timestamp, instant_literal, instant_to_local
from profilekit.operators.joins import key_match, resolve_label
from profilekit.operators.versions import newest, oldest, latest_per_key
from profilekit.sources.tables import SourceTables

PARTNER_ID = 8148

# Device ids of the fuel-tanker (bowser) vehicles.
TANKER_DEVICES = (
    "dv_880000000000100",
    "dv_880000000000137",
    "dv_880000000000174",
    "dv_880000000000211",
    "dv_880000000000248",
    "dv_880000000000285",
    "dv_880000000000322",
    "dv_880000000000359",
    "dv_880000000000396",
    "dv_880000000000433",
)

PIPELINE_NAME = "vehicle_profile_cdc"
PROFILE_TABLE = "vehicle_profile"
CHECKPOINT_TABLE = "etl_checkpoints_SC"

# Vehicle columns the profile needs: keys plus everything that reaches the output.
ENTITY_COLUMNS = (
    "entityId", "simId", "vehicleNumber", "engineNumber", "speedSensorType", "vehicleType",
    "vehicleModel", "vehicleMake", "createdAt", "updatedAt", "activatedAt", "deactivatedAt",
    "dateOfActivation", "invoiceDate", "status", "clientLoginId", "deviceUniqueId_fk", "fuelType",
    "engineSpecification", "grossVehicleWeight", "manufacturingYear", "vehicleSegment",
    "equipmentTypeClass", "vehicleWheeler", "application", "adblueCapacity", "solutionType",
    "isDualEngine", "portedVehicle", "dgSetType", "constructionVehicleType",
    "vehicleRegistrationNumber", "registrationDate", "vehicleCategoryCode",
    "vehicleCategoryDescription", "vehicleClassDescription", "makerDescription", "makerModel",
    "bodyTypeDescription", "emissionNormsDescription", "numberOfAxles", "haulageType",
    "noOfWheels", "passengervehicletype", "transportationVehicleType", "eon_voltage",
    "eoff_voltage", "videoTelematicsId", "videoTelematicsType",
)

ENTITY_EPOCHS = ("createdAt", "updatedAt", "activatedAt", "deactivatedAt", "invoiceDate")

# Calibration columns carried into the profile.
CALIBRATION_COLUMNS = (
    "fuelSensorType", "minTankCapacity", "minValue", "maxTankCapacity", "maxValue",
    "calibration_filename", "hasSecondaryTank", "secondaryTankMaxValue",
    "secondary_tank_calibration_filename", "secondaryTankFuelSensorType",
    "secondaryTankMinCapacity", "secondaryTankMaxCapacity", "useInhouseAlgo", "fuelSensorAlgo",
    "obdAlgo", "preferedDataType", "availableDataTypes", "hasInSameTank", "fuelSensorNames",
    "isDualSensor",
)

# The profile's columns, in order, before the two audit columns.
PROFILE_COLUMNS = (
    "entityId", "vehicleNumber", "engineNumber", "speedSensorType", "vehicleType", "vehicleModel",
    "vehicleMake", "createdAt_entity", "updatedAt_entity", "activatedAt", "deactivatedAt",
    "dateOfActivation", "invoiceDate", "status", "clientLoginId", "deviceUniqueId_fk", "fuelType",
    "engineSpecification", "grossVehicleWeight", "manufacturingYear", "vehicleSegment",
    "equipmentTypeClass", "vehicleWheeler", "application", "adblueCapacity", "solutionType",
    "isDualEngine", "portedVehicle", "dgSetType", "constructionVehicleType",
    "vehicleRegistrationNumber", "registrationDate", "vehicleCategoryCode",
    "vehicleCategoryDescription", "vehicleClassDescription", "makerDescription", "makerModel",
    "bodyTypeDescription", "emissionNormsDescription", "numberOfAxles", "haulageType",
    "noOfWheels", "passengervehicletype", "transportationVehicleType", "eon_voltage",
    "eoff_voltage", "clientName_client", "pincode", "createdAt_client", "updatedAt_client",
    "partnerLoginId", "zone", "serviceType", "channelPartnerType", "service_provider_name",
    "totalPotentialVehicles", "zonalManager_client", "keyAccountManager_client", "fuelSensorType",
    "minTankCapacity", "minValue", "maxTankCapacity", "maxValue", "calibration_filename",
    "calibration_file_encoded", "hasSecondaryTank", "secondaryTankMaxValue",
    "secondary_tank_calibration_filename", "secondaryTankFuelSensorType",
    "secondaryTankMinCapacity", "secondaryTankMaxCapacity", "useInhouseAlgo", "overallThreshold",
    "fuelSensorAlgo", "obdAlgo", "preferedDataType", "availableDataTypes", "hasInSameTank",
    "fuelSensorNames", "isDualSensor", "model_name", "devicetype", "videoTelematicsId",
    "videoTelematicsType", "is_bowser_vehicle",
)

# Columns stored as nullable 64-bit integers; a fractional value is an error.
INTEGER_COLUMNS = (
    "dateOfActivation", "clientLoginId", "manufacturingYear", "isDualEngine", "portedVehicle",
    "noOfWheels", "useInhouseAlgo", "hasInSameTank",
)


@dataclass(frozen=True)
class ProfileConfig:
    """Business settings of the profile; every value the job would otherwise hard-code."""

    partner_id: int = PARTNER_ID
    default_threshold: float = DEFAULT_THRESHOLD
    tanker_devices: Sequence[str] = TANKER_DEVICES
    status_labels: Mapping[int, str] = field(default_factory=lambda: dict(STATUS_LABELS))
    noise_words: Sequence[str] = NOISE_WORDS
    maker_rules: Sequence[MakerRule] = MAKER_RULES
    placeholders: Sequence[str] = PLACEHOLDERS
    display_zone: str = "Asia/Kolkata"
    local_timestamps: bool = False
    match_null_keys: bool = True
    strict_settings: bool = True


# ---------------------------------------------------------------------------------------------
# Dimensions


def partner_clients(clients: DataFrame, partner_id: int = PARTNER_ID) -> DataFrame:
    """Client records of one reseller partner; rows with a null partner are excluded."""
    return clients.where(F.col("partnerLoginId") == F.lit(partner_id))


SETTINGS_ORDER = (newest("updated_at"), oldest("created_at"), oldest("algo_params"))


def chosen_settings(history: DataFrame) -> DataFrame:
    """One settings row per device key (null keys one group): newest update, then oldest creation,
    nulls last in both, then the smallest document. The row is chosen before its document is read.
    """
    rows = history.select("uniqueid", "updated_at", "created_at", "algo_params")
    return latest_per_key(rows, ["uniqueid"], SETTINGS_ORDER)


def latest_settings(history: DataFrame, strict: bool = True) -> DataFrame:
    """Chosen settings row per device with its raw ``overallThreshold`` (NaN kept, missing null).

    With ``strict`` a chosen document that is malformed, repeats a key or holds a non-numeric
    threshold fails the job; documents of rows that are not chosen never matter.
    """
    return with_document_number(chosen_settings(history), "algo_params", "overallThreshold", strict=strict)


def device_thresholds(history: DataFrame, config: ProfileConfig = ProfileConfig()) -> DataFrame:
    """Per device key: the threshold to apply (default for missing, JSON null or NaN)."""
    latest = latest_settings(history, config.strict_settings)
    return latest.select(
        "uniqueid",
        fill_default(F.col("overallThreshold"), config.default_threshold).alias("overallThreshold"),
    )


def _device_join(left: DataFrame, right: DataFrame, right_key: str, how: str, config: ProfileConfig) -> DataFrame:
    """Join on the vehicle's device key, null keys matching when configured.

    Both sides are shuffled by Spark's own null-safe key, so the join reads two shuffle stages and
    adaptive execution can split the partition of a hot device key (null or shared) on the vehicle
    side; re-using a grouping's partitioning for the device side would rule that out.
    """
    cond = key_match(F.col("deviceUniqueId_fk"), F.col(right_key), config.match_null_keys)
    return left.join(right, cond, how).drop(right_key)


def vehicle_thresholds(
    entities: DataFrame, history: DataFrame, config: ProfileConfig = ProfileConfig()
) -> DataFrame:
    """Every vehicle with its current threshold and whether a settings row was found."""
    vehicles = entities.select("entityId", "deviceUniqueId_fk")
    per_device = device_thresholds(history, config).withColumn("has_settings", F.lit(True))
    joined = _device_join(vehicles, per_device, "uniqueid", "left", config)
    return joined.select(
        "entityId",
        "deviceUniqueId_fk",
        F.coalesce(F.col("overallThreshold"), F.lit(float(config.default_threshold))).alias("overallThreshold"),
        F.coalesce(F.col("has_settings"), F.lit(False)).alias("has_settings"),
    )


def manager_names(clients: DataFrame, users: DataFrame) -> DataFrame:
    """Clients with zonal and key-account manager ids replaced by usernames (raw, not cleaned).

    ``users`` is a staff list from the second database. An unknown or null id gives null.
    """
    out = resolve_label(clients, "zonalManager", users, "id", "username", "zonalManager_client")
    return resolve_label(out, "keyAccountManager", users, "id", "username", "keyAccountManager_client")


def client_dimension(
    clients: DataFrame,
    users: DataFrame,
    config: ProfileConfig = ProfileConfig(),
    local_times: bool = True,
) -> DataFrame:
    """Partner clients with manager names, cleaned, and creation/update times.

    Times are wall-clock times in ``config.display_zone`` when ``local_times``, else UTC instants.
    """
    named = manager_names(partner_clients(clients, config.partner_id), users)
    convert = (lambda c: epoch_to_local(c, config.display_zone)) if local_times else epoch_to_timestamp
    shaped = named.select(
        "id",
        "loginId",
        F.col("clientName").alias("clientName_client"),
        "pincode",
        convert(F.col("createdAt")).alias("createdAt_client"),
        convert(F.col("updatedAt")).alias("updatedAt_client"),
        "partnerLoginId",
        "zone",
        "serviceType",
        "channelPartnerType",
        "totalPotentialVehicles",
        "zonalManager_client",
        "keyAccountManager_client",
    )
    return scrub_nulls(shaped, config.placeholders)


def device_dimension(devices: DataFrame, models: DataFrame) -> DataFrame:
    """Every device registration with its model name and type (null for an unknown model)."""
    model = models.select(F.col("id").alias("__model_id"), "model_name", "devicetype")
    joined = devices.select("id", "uniqueDeviceId", "deviceModelId").join(
        model, F.col("deviceModelId") == F.col("__model_id"), "left"
    )
    return joined.select("id", "uniqueDeviceId", "deviceModelId", "model_name", "devicetype")


def sim_carriers(sims: DataFrame, providers: DataFrame) -> DataFrame:
    """Each SIM with its carrier id and raw carrier name."""
    carrier = providers.select(F.col("id").alias("__sp_id"), F.col("name").alias("service_provider_name"))
    joined = sims.select("id", "serviceProviderId").join(carrier, F.col("serviceProviderId") == F.col("__sp_id"), "left")
    return joined.select(F.col("id").alias("simId"), "serviceProviderId", "service_provider_name")


def calibration_dimension(fuel: DataFrame, config: ProfileConfig = ProfileConfig()) -> DataFrame:
    """Every calibration row, cleaned, with the spreadsheet flag computed from the raw filename."""
    flagged = fuel.select(
        "id",
        "vehicleId",
        *CALIBRATION_COLUMNS[:6],
        suffix_flag(F.col("calibration_filename")).alias("calibration_file_encoded"),
        *CALIBRATION_COLUMNS[6:],
    )
    return scrub_nulls(flagged, config.placeholders)


# ---------------------------------------------------------------------------------------------
# The profile


def partner_vehicles(entities: DataFrame, clients: DataFrame, config: ProfileConfig = ProfileConfig()) -> DataFrame:
    """The vehicles that belong to a client of the partner, one row each."""
    logins = partner_clients(clients, config.partner_id).select(F.col("loginId").alias("__login")).distinct()
    return entities.join(logins, key_match(F.col("clientLoginId"), F.col("__login"), config.match_null_keys), "left_semi")


def profile_bridges(vehicles: DataFrame, t: SourceTables, config: ProfileConfig) -> dict[str, DataFrame]:
    """The lookups of ``vehicles``, cleaned and keyed by ``entityId``; without a match there is no row."""
    clients = client_dimension(t.client_details, t.users, config, local_times=config.local_timestamps)
    client = vehicles.select("entityId", "clientLoginId").join(
        clients.withColumnRenamed("id", "clientId"),
        key_match(F.col("clientLoginId"), F.col("loginId"), config.match_null_keys),
    ).drop("clientLoginId", "loginId")

    carriers = sim_carriers(t.sim_details, scrub_nulls(t.service_providers, config.placeholders))
    carrier = vehicles.select("entityId", "simId").join(carriers, "simId").select("entityId", "service_provider_name")

    # Registrations and settings are two separate bridges, each re-keyed by entityId right after
    # its join: a hot device key (null, or shared by many vehicles) then sits in a standalone join
    # whose skewed partition adaptive execution can split without breaking a downstream layout.
    devices = device_dimension(t.device_details, scrub_nulls(t.device_models, config.placeholders)).select(
        F.col("id").alias("deviceId"), "uniqueDeviceId", "model_name", "devicetype"
    )
    vehicle_devices = vehicles.select("entityId", "deviceUniqueId_fk")
    device = _device_join(vehicle_devices, devices, "uniqueDeviceId", "inner", config).select(
        "entityId", "deviceId", "model_name", "devicetype"
    )
    thresholds = device_thresholds(t.vehicle_algo_details, config)
    settings = _device_join(vehicle_devices, thresholds, "uniqueid", "inner", config).select(
        "entityId", "overallThreshold"
    )

    calibration = calibration_dimension(t.fuel_calibration_detail.where(F.col("vehicleId").isNotNull()), config)
    calibration = calibration.withColumnsRenamed({"vehicleId": "entityId", "id": "fuelCalibrationId"})
    return {"client": client, "carrier": carrier, "device": device, "settings": settings, "calibration": calibration}


def build_profile(
    t: SourceTables,
    config: ProfileConfig = ProfileConfig(),
    run_ts: datetime | None = None,
) -> DataFrame:
    """The profile row set: one row per vehicle x partner client record x calibration x device
    registration, with the 85 profile columns and, when ``run_ts`` is given, the two audit columns
    ``created_at`` and ``updated_at`` set to that instant on every row."""
    vehicles = partner_vehicles(t.entities, t.client_details, config)
    bridges = profile_bridges(vehicles, t, config)
    named = with_canonical_maker(
        vehicles.select(*ENTITY_COLUMNS), "makerDescription", "makerDescription", config.noise_words, config.maker_rules
    )
    wide = (
        scrub_nulls(named, config.placeholders)
        .join(bridges["client"], "entityId", "inner")
        .join(bridges["carrier"], "entityId", "left")
        .join(bridges["calibration"], "entityId", "left")
        .join(bridges["device"], "entityId", "left")
        .join(bridges["settings"], "entityId", "left")
    )
    filled = wide.na.fill({"overallThreshold": float(config.default_threshold), "calibration_file_encoded": 0})
    shaped = filled.select(*[_profile_column(filled, c, config) for c in PROFILE_COLUMNS])
    if run_ts is not None:
        stamp = instant_literal(run_ts)
        shaped = shaped.withColumns({"created_at": stamp, "updated_at": stamp})
    return shaped


def _instant(df: DataFrame, column: str, config: ProfileConfig):
    """Epoch seconds become instants; columns already holding instants (a staged snapshot) pass.

    With ``config.local_timestamps`` the result is the wall-clock time in ``config.display_zone``
    (TIMESTAMP_NTZ) instead of the instant.
    """
    if isinstance(df.schema[column].dataType, NumericType):
        value = epoch_to_timestamp(F.col(column))
    else:
        value = F.col(column)
    return instant_to_local(value, config.display_zone) if config.local_timestamps else value


def _profile_column(df: DataFrame, name: str, config: ProfileConfig):
    if name in ("createdAt_entity", "updatedAt_entity"):
        return _instant(df, name.replace("_entity", ""), config).alias(name)
    if name in ("activatedAt", "deactivatedAt", "invoiceDate"):
        return _instant(df, name, config).alias(name)
    if name == "status":
        return map_codes(F.col("status"), config.status_labels).alias(name)
    if name == "is_bowser_vehicle":
        return member_flag(F.col("deviceUniqueId_fk"), config.tanker_devices).alias(name)
    if name in INTEGER_COLUMNS:
        return to_long_strict(F.col(name), name).alias(name)
    return F.col(name)
