"""Named jobs over the fleet back-office tables.

Every job takes a ``SparkSession`` and the folder holding the source snapshots (one Parquet dataset
per table) and returns a lazy ``DataFrame``; jobs that publish or checkpoint also write. They are
grouped as: cleaning views, lookups and joins, latest-version views, profile-level jobs, incremental
sync, and data-quality reports (see ``profilekit.plans.quality``).
"""

from __future__ import annotations

import math
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profilekit.functions.codes import fill_default, map_codes, member_flag, suffix_flag
from profilekit.functions.documents import json_number
from profilekit.functions.names import any_rule_matches, canonical_from_tokens, maker_tokens, with_canonical_maker
from profilekit.functions.nulls import nan_to_null, scrub_nulls, scrub_placeholder
from profilekit.functions.times import MAX_EPOCH_SECONDS, epoch_to_local, epoch_to_timestamp, utc_instant, valid_epoch
from profilekit.operators.joins import enrich, key_match, key_pair_names, resolve_label, with_key_pair
from profilekit.operators.versions import latest_per_key, newest, oldest
from profilekit.plans import profile as P
from profilekit.plans import publish, quality
from profilekit.plans.publish import run_timestamp
from profilekit.sources.tables import load_sources, read_table

CONFIG = P.ProfileConfig()

# Default previous sync mark for incremental extracts.
DEFAULT_MARK = datetime(2025, 1, 1, tzinfo=timezone.utc)


def _read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return read_table(spark, source_dir, table)


def _grouped_by_pair(df: DataFrame, key: str, name: str | None = None):
    """``df`` grouped by the null-safe pair of ``key`` (null keys one group), ready to ``agg``."""
    value, is_null = key_pair_names(name or key)
    return with_key_pair(df, key, name).groupBy(value, is_null)


# ---------------------------------------------------------------------------------------------
# Cleaning views


def maker_name_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each vehicle's maker name normalised, with corporate noise words removed."""
    e = _read(spark, source_dir, "entities")
    return e.select("entityId", "makerDescription", maker_tokens(F.col("makerDescription")).alias("maker_tokens"))


def maker_canonical_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each vehicle's canonical maker by the ordered maker rules (placeholder results become null)."""
    e = _read(spark, source_dir, "entities").select("entityId", "makerDescription")
    named = with_canonical_maker(e, "makerDescription", "maker")
    return named.withColumn("maker", scrub_placeholder(F.col("maker")))


def maker_mapping_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw maker spelling with its canonical maker and number of vehicles.

    Vehicles are counted per spelling first (combined map-side), so the rules run once per
    distinct spelling rather than once per vehicle.
    """
    e = _read(spark, source_dir, "entities")
    counts = e.groupBy("makerDescription").agg(F.count(F.lit(1)).alias("vehicles"))
    named = with_canonical_maker(counts, "makerDescription", "maker")
    return named.select("makerDescription", scrub_placeholder(F.col("maker")).alias("maker"), "vehicles")


def maker_unmapped_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw maker spellings that no maker rule recognises, with their fallback maker and vehicles.

    These spellings get the first remaining word as their maker; their vehicle counts show where a
    new rule would clean the most profile rows.
    """
    e = _read(spark, source_dir, "entities")
    counts = e.groupBy("makerDescription").agg(F.count(F.lit(1)).alias("vehicles"))
    # The tokens are the output of a second aggregation on the same (already partitioned) key: the
    # rule tests then read a plain column instead of each re-running the token regexes.
    tokens = counts.groupBy("makerDescription", "vehicles").agg(
        F.max(maker_tokens(F.col("makerDescription"))).alias("maker_tokens")
    )
    unmatched = tokens.where(~any_rule_matches(F.col("maker_tokens")))
    return unmatched.select(
        "makerDescription",
        "maker_tokens",
        scrub_placeholder(canonical_from_tokens(F.col("maker_tokens"))).alias("maker"),
        "vehicles",
    )


def scrubbed_client_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """The client table with every placeholder string turned into null."""
    return scrub_nulls(_read(spark, source_dir, "client_details"))


CALIBRATION_DOUBLES = (
    "minTankCapacity", "minValue", "maxTankCapacity", "maxValue", "secondaryTankMaxValue",
    "secondaryTankMinCapacity", "secondaryTankMaxCapacity",
)


def calibration_nan_scrub(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calibration measurements with NaN replaced by null."""
    f = _read(spark, source_dir, "fuel_calibration_detail")
    return f.select("id", "vehicleId", *[nan_to_null(F.col(c)).alias(c) for c in CALIBRATION_DOUBLES])


def vehicle_status_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each vehicle's status code and label; unknown codes keep the vehicle with a null label."""
    e = _read(spark, source_dir, "entities")
    return e.select("entityId", F.col("status").alias("status_code"), map_codes(F.col("status")).alias("status"))


def entity_epoch_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each vehicle's epoch columns as UTC instants (impossible values null)."""
    e = _read(spark, source_dir, "entities")
    return e.select(
        "entityId",
        epoch_to_timestamp(F.col("createdAt")).alias("createdAt_entity"),
        epoch_to_timestamp(F.col("updatedAt")).alias("updatedAt_entity"),
        epoch_to_timestamp(F.col("activatedAt")).alias("activatedAt"),
        epoch_to_timestamp(F.col("deactivatedAt")).alias("deactivatedAt"),
        epoch_to_timestamp(F.col("invoiceDate")).alias("invoiceDate"),
        "dateOfActivation",
    )


def vehicle_local_times(spark: SparkSession, source_dir: str, zone: str = P.ProfileConfig.display_zone) -> DataFrame:
    """Each vehicle's and its partner client's timestamps as wall-clock time in ``zone``."""
    e = _read(spark, source_dir, "entities")
    c = P.partner_clients(_read(spark, source_dir, "client_details")).select(
        F.col("id").alias("clientId"), F.col("loginId").alias("__login"),
        F.col("createdAt").alias("__c_created"), F.col("updatedAt").alias("__c_updated"),
    )
    joined = e.join(c, key_match(F.col("clientLoginId"), F.col("__login"), True), "left")
    return joined.select(
        "entityId",
        "clientId",
        epoch_to_local(F.col("createdAt"), zone).alias("createdAt_entity"),
        epoch_to_local(F.col("updatedAt"), zone).alias("updatedAt_entity"),
        epoch_to_local(F.col("activatedAt"), zone).alias("activatedAt"),
        epoch_to_local(F.col("deactivatedAt"), zone).alias("deactivatedAt"),
        epoch_to_local(F.col("invoiceDate"), zone).alias("invoiceDate"),
        epoch_to_local(F.col("__c_created"), zone).alias("createdAt_client"),
        epoch_to_local(F.col("__c_updated"), zone).alias("updatedAt_client"),
    )


def tanker_vehicle_flags(spark: SparkSession, source_dir: str, devices=P.TANKER_DEVICES) -> DataFrame:
    """Whether each vehicle is a fuel tanker: its fitted device is on the tanker device list."""
    e = _read(spark, source_dir, "entities")
    return e.select("entityId", "deviceUniqueId_fk", member_flag(F.col("deviceUniqueId_fk"), devices).alias("is_bowser_vehicle"))


def client_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Partner client records cleaned, with manager usernames and local creation/update times."""
    return P.client_dimension(_read(spark, source_dir, "client_details"), _read(spark, source_dir, "users"), CONFIG)


def calibration_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every calibration row cleaned, with the spreadsheet flag."""
    return P.calibration_dimension(_read(spark, source_dir, "fuel_calibration_detail"), CONFIG)


# ---------------------------------------------------------------------------------------------
# Lookups and joins


def partner_clients(spark: SparkSession, source_dir: str, partner_id: int = P.PARTNER_ID) -> DataFrame:
    """Client records of one reseller partner (any status)."""
    c = P.partner_clients(_read(spark, source_dir, "client_details"), partner_id)
    return c.select("id", "loginId", "clientName", "partnerLoginId", "status")


def vehicles_with_client(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicles paired with their partner client records; other partners' vehicles and orphans drop."""
    e = _read(spark, source_dir, "entities").select("entityId", "clientLoginId")
    c = P.partner_clients(_read(spark, source_dir, "client_details")).select(
        F.col("id").alias("clientId"), F.col("loginId").alias("__login"),
        F.col("clientName").alias("clientName_client"), "partnerLoginId",
    )
    joined = e.join(c, key_match(F.col("clientLoginId"), F.col("__login"), True), "inner")
    return joined.select("entityId", "clientLoginId", "clientId", "clientName_client", "partnerLoginId")


def vehicle_client_suffixed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicles joined to partner clients, clashing client columns suffixed with ``_client``."""
    e = _read(spark, source_dir, "entities").select("entityId", "clientLoginId", "status", "createdAt", "updatedAt")
    c = P.partner_clients(_read(spark, source_dir, "client_details")).select(
        F.col("id").alias("clientId"), "loginId", "status", "createdAt", "updatedAt"
    )
    joined = enrich(e, c, "clientLoginId", "loginId", how="inner", suffix="_client", match_nulls=True)
    return joined.select(
        "entityId", "clientId", "status", "status_client", "createdAt", "createdAt_client", "updatedAt", "updatedAt_client"
    )


def client_manager_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Partner clients with manager ids replaced by cleaned staff usernames."""
    c = P.partner_clients(_read(spark, source_dir, "client_details"))
    named = P.manager_names(c, _read(spark, source_dir, "users"))
    return named.select(
        "id",
        "loginId",
        scrub_placeholder(F.col("zonalManager_client")).alias("zonalManager_client"),
        scrub_placeholder(F.col("keyAccountManager_client")).alias("keyAccountManager_client"),
    )


def vehicle_carrier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each vehicle's carrier, found through its SIM card."""
    e = _read(spark, source_dir, "entities").select("entityId", "simId")
    sims = P.sim_carriers(_read(spark, source_dir, "sim_details"), _read(spark, source_dir, "service_providers"))
    joined = e.join(sims, "simId", "left")
    return joined.select(
        "entityId", "simId", "serviceProviderId", scrub_placeholder(F.col("service_provider_name")).alias("service_provider_name")
    )


def vehicle_calibrations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every calibration row of each vehicle (no deduplication), with the spreadsheet flag."""
    e = _read(spark, source_dir, "entities").select("entityId")
    f = _read(spark, source_dir, "fuel_calibration_detail").select(
        F.col("vehicleId").alias("entityId"), F.col("id").alias("fuelCalibrationId"), "calibration_filename", "maxTankCapacity"
    )
    joined = e.join(f, "entityId", "left")
    return joined.select(
        "entityId",
        "fuelCalibrationId",
        "calibration_filename",
        suffix_flag(F.col("calibration_filename")).alias("calibration_file_encoded"),
        nan_to_null(F.col("maxTankCapacity")).alias("maxTankCapacity"),
    )


def device_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every device registration with its model name and type."""
    return P.device_dimension(_read(spark, source_dir, "device_details"), _read(spark, source_dir, "device_models"))


def vehicle_device_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each vehicle with the registrations of its device key and their model."""
    e = _read(spark, source_dir, "entities").select("entityId", "deviceUniqueId_fk")
    d = device_dimension(spark, source_dir).select(
        F.col("id").alias("deviceId"), F.col("uniqueDeviceId").alias("__key"), "model_name", "devicetype"
    )
    joined = e.join(d, key_match(F.col("deviceUniqueId_fk"), F.col("__key"), True), "left")
    return joined.select("entityId", "deviceUniqueId_fk", "deviceId", "model_name", "devicetype")


def vehicle_threshold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each vehicle's current fuel-alert threshold from its device's latest settings (default 12)."""
    return P.vehicle_thresholds(
        _read(spark, source_dir, "entities"), _read(spark, source_dir, "vehicle_algo_details"), CONFIG
    )


def partner_vehicle_thresholds(spark: SparkSession, source_dir: str) -> DataFrame:
    """For the partner: each vehicle with its client name, status label and current threshold."""
    e = _read(spark, source_dir, "entities").select("entityId", "clientLoginId", "status", "deviceUniqueId_fk")
    c = P.partner_clients(_read(spark, source_dir, "client_details"), CONFIG.partner_id).select(
        F.col("loginId").alias("__login"), F.col("clientName").alias("clientName_client")
    )
    paired = e.join(c, key_match(F.col("clientLoginId"), F.col("__login"), True), "inner")
    thresholds = P.device_thresholds(_read(spark, source_dir, "vehicle_algo_details"), CONFIG)
    joined = paired.join(thresholds, key_match(F.col("deviceUniqueId_fk"), F.col("uniqueid"), True), "left")
    return joined.select(
        "entityId",
        "clientLoginId",
        scrub_placeholder(F.col("clientName_client")).alias("clientName_client"),
        map_codes(F.col("status")).alias("status"),
        F.coalesce(F.col("overallThreshold"), F.lit(CONFIG.default_threshold)).alias("overallThreshold"),
    )


def orphan_vehicles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicles the profile drops, with the reason: no client record, or other partners only."""
    e = _read(spark, source_dir, "entities").select("entityId", "clientLoginId")
    logins = _read(spark, source_dir, "client_details").groupBy(F.col("loginId").alias("__login")).agg(
        F.max(F.coalesce(F.col("partnerLoginId") == F.lit(CONFIG.partner_id), F.lit(False))).alias("__has_partner")
    )
    joined = e.join(logins, key_match(F.col("clientLoginId"), F.col("__login"), True), "left")
    return joined.where(~F.coalesce(F.col("__has_partner"), F.lit(False))).select(
        "entityId",
        "clientLoginId",
        F.when(F.col("__has_partner").isNull(), F.lit("no_client"))
        .otherwise(F.lit("other_partner"))
        .alias("reason"),
    )


def client_unknown_managers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Partner clients whose zonal or key-account manager id matches no staff user."""
    c = P.partner_clients(_read(spark, source_dir, "client_details"))
    roles = c.select(
        "id",
        "loginId",
        F.explode(
            F.array(
                F.struct(F.lit("zonal").alias("role"), F.col("zonalManager").alias("manager_id")),
                F.struct(F.lit("key_account").alias("role"), F.col("keyAccountManager").alias("manager_id")),
            )
        ).alias("r"),
    ).select("id", "loginId", "r.role", "r.manager_id")
    users = _read(spark, source_dir, "users").select(F.col("id").alias("__user"))
    return roles.where(F.col("manager_id").isNotNull()).join(
        users, F.col("manager_id") == F.col("__user"), "left_anti"
    )


def account_manager_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per key account manager: the partner's clients, their vehicles, how many of these are activated,
    and the clients' potential fleet.

    A login with several client records counts once, by its most recently updated record, and so do its
    vehicles. Vehicles are counted per login first, so a large fleet moves as one row.
    """
    clients = P.partner_clients(_read(spark, source_dir, "client_details"), CONFIG.partner_id)
    clients = _latest_by_update(
        clients.select("loginId", "id", "keyAccountManager", "totalPotentialVehicles", "updatedAt", "createdAt"), "loginId", "id"
    )
    fleets = _read(spark, source_dir, "entities").groupBy(F.col("clientLoginId").alias("__login")).agg(
        F.count(F.lit(1)).alias("vehicles"), F.count_if(F.col("status") == 1).alias("activated")
    )
    managers = (
        clients.join(fleets, key_match(F.col("loginId"), F.col("__login"), True), "left")
        .groupBy("keyAccountManager")
        .agg(
            F.count(F.lit(1)).alias("clients"),
            F.coalesce(F.sum("vehicles"), F.lit(0)).alias("vehicles"),
            F.coalesce(F.sum("activated"), F.lit(0)).alias("activated"),
            F.sum("totalPotentialVehicles").alias("potential_vehicles"),
        )
    )
    named = resolve_label(managers, "keyAccountManager", _read(spark, source_dir, "users"), "id", "username", "username")
    return named.select(
        "keyAccountManager", scrub_placeholder(F.col("username")).alias("username"),
        "clients", "vehicles", "activated", "potential_vehicles",
    )


# ---------------------------------------------------------------------------------------------
# Latest versions


def latest_settings_per_device(spark: SparkSession, source_dir: str) -> DataFrame:
    """One settings row per device key with its raw threshold (NaN kept, missing null)."""
    return P.latest_settings(_read(spark, source_dir, "vehicle_algo_details"), strict=True)


def stale_device_settings(spark: SparkSession, source_dir: str, max_age_days: int = 365) -> DataFrame:
    """Devices whose current settings row is at least ``max_age_days`` older than the newest settings
    update in the history (or has no update time), with the number of vehicles fitted with each.

    A stale row means the device's fuel-alert threshold has not been reviewed for a long time. Ages
    count whole days before the history's newest ``updated_at``, so the report is reproducible.
    """
    history = _read(spark, source_dir, "vehicle_algo_details")
    newest_update = history.select(F.unix_micros(F.max("updated_at"))).scalar()
    chosen = P.chosen_settings(history).where(F.col("uniqueid").isNotNull())
    age = F.floor((newest_update - F.unix_micros(F.col("updated_at"))) / F.lit(86_400_000_000)).cast("long")
    stale = chosen.select("uniqueid", "updated_at", age.alias("age_days")).where(
        F.col("updated_at").isNull() | (F.col("age_days") >= max_age_days)
    )
    fitted = (
        _read(spark, source_dir, "entities")
        .where(F.col("deviceUniqueId_fk").isNotNull())
        .groupBy(F.col("deviceUniqueId_fk").alias("uniqueid"))
        .agg(F.count(F.lit(1)).alias("vehicles"))
    )
    joined = stale.join(fitted, "uniqueid", "left")
    return joined.select("uniqueid", "updated_at", "age_days", F.coalesce(F.col("vehicles"), F.lit(0)).alias("vehicles"))


def _latest_by_update(df: DataFrame, key: str, tiebreak: str, count_as: str | None = None) -> DataFrame:
    ranked = df.withColumns({"__updated": valid_epoch(F.col("updatedAt")), "__created": valid_epoch(F.col("createdAt"))})
    latest = latest_per_key(
        ranked, [key], [newest("__updated"), oldest("__created"), oldest(tiebreak)], count_as=count_as
    )
    return latest.drop("__updated", "__created")


def latest_client_per_login(spark: SparkSession, source_dir: str) -> DataFrame:
    """One client record per login: the most recently updated one, with the number of records."""
    c = _read(spark, source_dir, "client_details").select("loginId", "id", "clientName", "partnerLoginId", "updatedAt", "createdAt")
    latest = _latest_by_update(c, "loginId", "id", "records")
    return latest.select("loginId", "id", "clientName", "partnerLoginId", "updatedAt", "records")


def latest_calibration_per_vehicle(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current calibration row of each vehicle id, with the number of uploads."""
    f = _read(spark, source_dir, "fuel_calibration_detail").where(F.col("vehicleId").isNotNull())
    f = f.select("vehicleId", "id", "calibration_filename", "status", "updatedAt", "createdAt")
    latest = _latest_by_update(f, "vehicleId", "id", "uploads")
    return latest.select("vehicleId", "id", "calibration_filename", "status", "updatedAt", "uploads")


def latest_device_registration(spark: SparkSession, source_dir: str) -> DataFrame:
    """One registration per device key, the most recently updated, with the number of registrations."""
    d = _read(spark, source_dir, "device_details").select("uniqueDeviceId", "id", "deviceModelId", "status", "updatedAt", "createdAt")
    latest = _latest_by_update(d, "uniqueDeviceId", "id", "registrations")
    return latest.select("uniqueDeviceId", "id", "deviceModelId", "status", "registrations")


def device_threshold_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods of constant fuel-alert threshold per device, from the settings history.

    A settings row is in force from its update until the device's next one. Rows without an update
    time or with an invalid document do not count; of rows with the same update time the first created
    does. Null keys are one device. The last period of a device is open (``valid_to`` is null).

    A device may hold a large part of the history, so its rows are compared day by day, and the days
    are linked through one row for each: how the day ended and when its first period began.
    """
    history = _read(spark, source_dir, "vehicle_algo_details").where(F.col("updated_at").isNotNull())
    valid = quality.split_on_reason(quality.settings_problems(history), failing=False)
    counting = latest_per_key(valid, ["uniqueid", "updated_at"], [oldest("created_at"), oldest("algo_params")])
    threshold = fill_default(json_number(F.col("algo_params")), CONFIG.default_threshold)
    steps = counting.select(
        "uniqueid", "updated_at", threshold.alias("overallThreshold"), F.unix_date(F.to_date("updated_at")).alias("day")
    )
    in_day = Window.partitionBy("uniqueid", "day").orderBy("updated_at")
    across_days = Window.partitionBy("uniqueid").orderBy("day")

    days = steps.groupBy("uniqueid", "day").agg(F.max_by("overallThreshold", "updated_at").alias("last"))
    days = days.select("uniqueid", "day", F.lag("last").over(across_days).alias("carried"))
    before = F.coalesce(F.lag("overallThreshold").over(in_day), F.col("carried"))
    starts = _join_days(steps, days).withColumn("before", before)
    starts = starts.where(~F.col("before").eqNullSafe(F.col("overallThreshold"))).drop("before", "carried")

    days = starts.groupBy("uniqueid", "day").agg(F.min("updated_at").alias("first"))
    days = days.select("uniqueid", "day", F.lead("first").over(across_days).alias("next_day"))
    valid_to = F.coalesce(F.lead("updated_at").over(in_day), F.col("next_day"))
    return _join_days(starts, days).select(
        "uniqueid", F.col("updated_at").alias("valid_from"), valid_to.alias("valid_to"), "overallThreshold"
    )


def _join_days(rows: DataFrame, days: DataFrame) -> DataFrame:
    """``rows`` with the columns of their device's day; null devices match."""
    days = days.withColumnsRenamed({"uniqueid": "__device", "day": "__day"})
    same = F.col("uniqueid").eqNullSafe(F.col("__device")) & (F.col("day") == F.col("__day"))
    return rows.join(days, same).drop("__device", "__day")


# ---------------------------------------------------------------------------------------------
# Fan-out reports


def calibration_fanout_vehicles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicles with two or more calibration rows, which therefore repeat in the profile."""
    per_vehicle = (
        _read(spark, source_dir, "fuel_calibration_detail")
        .groupBy(F.col("vehicleId").alias("entityId"))
        .agg(
            F.count(F.lit(1)).alias("calibration_rows"),
            F.sum(suffix_flag(F.col("calibration_filename"))).cast("long").alias("xlsx_rows"),
        )
        .where(F.col("calibration_rows") >= 2)
    )
    vehicles = _read(spark, source_dir, "entities").select("entityId")
    return vehicles.join(per_vehicle, "entityId", "inner").select("entityId", "calibration_rows", "xlsx_rows")


def duplicate_device_registrations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Device keys registered twice or more, with how many vehicles each would multiply."""
    value, is_null = key_pair_names("uniqueDeviceId")
    repeated = (
        _grouped_by_pair(_read(spark, source_dir, "device_details"), "uniqueDeviceId")
        .agg(F.count(F.lit(1)).alias("registrations"))
        .where(F.col("registrations") >= 2)
    )
    # Vehicles per device key, grouped by the same key pair: the join needs no further shuffle.
    per_key = (
        _grouped_by_pair(_read(spark, source_dir, "entities"), "deviceUniqueId_fk", "uniqueDeviceId")
        .agg(F.count(F.lit(1)).alias("__vehicles"))
        .withColumnsRenamed({value: "__kv", is_null: "__kn"})
    )
    joined = repeated.join(
        per_key, (F.col(value) == F.col("__kv")) & (F.col(is_null) == F.col("__kn")), "left"
    )
    return joined.select(
        F.when(~F.col(is_null), F.col(value)).alias("uniqueDeviceId"),
        "registrations",
        F.coalesce(F.col("__vehicles"), F.lit(0)).alias("vehicles"),
    )


# ---------------------------------------------------------------------------------------------
# Profile-level jobs


def build_profile(spark: SparkSession, source_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """The full vehicle profile (85 columns plus the two audit columns) from the nine sources."""
    return P.build_profile(load_sources(spark, source_dir), CONFIG, run_ts or run_timestamp())


def profile_row_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per profile row, the source rows that produced it: vehicle, client record, calibration row
    and device registration (ids, null where the left join found nothing).

    Explains fan-out to data owners: a vehicle appears once per combination of its partner client
    records, calibration rows and device registrations. Uses the profile's own join plan, pruned
    to the id columns.
    """
    t = load_sources(spark, source_dir)
    bridges = P.profile_bridges(P.partner_vehicles(t.entities, t.client_details, CONFIG), t, CONFIG)
    return (
        bridges["client"].select("entityId", "clientId")
        .join(bridges["calibration"].select("entityId", "fuelCalibrationId"), "entityId", "left")
        .join(bridges["device"].select("entityId", "deviceId"), "entityId", "left")
    )


def profile_control_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Control totals of the profile row set: rows, distinct vehicles, spreadsheet rows, threshold sum.

    Derived independently of the profile build, so it cross-checks a refresh: per vehicle, the
    number of partner client records c, calibration rows f (at least one) and device registrations
    d (at least one) give c x f x d profile rows. Every lookup is first reduced to one row per key,
    so the fan-out rows are counted without ever being produced, and a hot key is combined
    map-side.
    """
    t = load_sources(spark, source_dir)
    vehicles = t.entities.select("entityId", "clientLoginId", "deviceUniqueId_fk")
    logins = P.partner_clients(t.client_details, CONFIG.partner_id).groupBy(F.col("loginId").alias("__login")).agg(
        F.count(F.lit(1)).alias("c")
    )
    calibrations = t.fuel_calibration_detail.where(F.col("vehicleId").isNotNull()).groupBy(
        F.col("vehicleId").alias("entityId")
    ).agg(F.count(F.lit(1)).alias("f"), F.sum(suffix_flag(F.col("calibration_filename"))).alias("x"))
    # Registrations and thresholds are both one row per device key: merge them on the key pair
    # (no shuffle beyond the two groupings), so vehicles meet the device side in one join.
    value, is_null = key_pair_names("device")
    registrations = _grouped_by_pair(t.device_details, "uniqueDeviceId", "device").agg(F.count(F.lit(1)).alias("d"))
    thresholds = with_key_pair(P.device_thresholds(t.vehicle_algo_details, CONFIG), "uniqueid", "device")
    per_device = registrations.join(thresholds.drop("uniqueid"), [value, is_null], "full").select(
        F.when(~F.col(is_null), F.col(value)).alias("__device"), "d", "overallThreshold"
    )

    # The vehicle side may hold hot keys (one large fleet, null or shared device keys); each join
    # keeps Spark's own null-safe shuffle on both sides, where adaptive execution can split them.
    per_vehicle = (
        vehicles.join(logins, key_match(F.col("clientLoginId"), F.col("__login"), True), "inner")
        .join(calibrations, "entityId", "left")
        .join(per_device, key_match(F.col("deviceUniqueId_fk"), F.col("__device"), True), "left")
        .select(
            "entityId",
            (F.col("c") * F.greatest(F.coalesce(F.col("f"), F.lit(0)), F.lit(1)) * F.coalesce(F.col("d"), F.lit(1))).alias("rows"),
            (F.col("c") * F.coalesce(F.col("x"), F.lit(0)) * F.coalesce(F.col("d"), F.lit(1))).alias("xlsx"),
            F.coalesce(F.col("overallThreshold"), F.lit(CONFIG.default_threshold)).alias("threshold"),
        )
    )
    return per_vehicle.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("profile_rows"),
        F.count(F.lit(1)).alias("distinct_entities"),
        F.coalesce(F.sum("xlsx"), F.lit(0)).cast("long").alias("rows_calibration_xlsx"),
        F.coalesce(F.sum(F.col("rows") * F.col("threshold")), F.lit(0.0)).alias("threshold_sum"),
    )


def changed_vehicles_since_mark(spark: SparkSession, source_dir: str, mark: datetime = DEFAULT_MARK) -> DataFrame:
    """Vehicles updated strictly after ``mark`` (an instant); invalid update times are excluded.

    The condition is stated on the raw epoch column (whole seconds after the mark, within the
    convertible range), which is equivalent and lets the Parquet scan skip row groups by their
    min/max statistics.
    """
    e = _read(spark, source_dir, "entities")
    after = math.floor(utc_instant(mark).timestamp())
    v = F.col("updatedAt")
    changed = e.where((v > F.lit(after)) & (v >= F.lit(0)) & (v <= F.lit(MAX_EPOCH_SECONDS)))
    return changed.select(
        "entityId", "clientLoginId", "deviceUniqueId_fk", epoch_to_timestamp(v).alias("updatedAt_entity")
    )


def high_water_mark(spark: SparkSession, source_dir: str) -> DataFrame:
    """The greatest valid vehicle update instant over all vehicles."""
    return publish.high_water_mark(_read(spark, source_dir, "entities"))


def source_row_counts(spark: SparkSession, source_dir: str, partner_id: int = P.PARTNER_ID) -> DataFrame:
    """Rows fetched per source table; the client table counts the partner's rows only."""
    tables = dict(load_sources(spark, source_dir).items())
    tables["client_details"] = P.partner_clients(tables["client_details"], partner_id)
    return quality.row_counts(tables)

