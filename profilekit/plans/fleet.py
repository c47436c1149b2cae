"""Fleet reports: vehicles in service month by month, and vehicles that share hardware."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilekit.functions.nulls import scrub_placeholder
from profilekit.functions.times import epoch_to_local, valid_epoch
from profilekit.operators.components import connected_components
from profilekit.plans.profile import ProfileConfig, partner_vehicles
from profilekit.sources.tables import read_table

CONFIG = ProfileConfig()


def monthly_fleet_in_service(
    spark: SparkSession, source_dir: str, first: date = date(2021, 1, 1), last: date = date(2026, 12, 1), config: ProfileConfig = CONFIG,
) -> DataFrame:
    """For each client of the partner and calendar month: vehicles in service, and how many came and went.

    A vehicle serves from its activation up to its deactivation, if that is later; months are those of
    ``config.display_zone``. Vehicles with the same client and the same months are counted before they are spread over these.
    """
    vehicles = partner_vehicles(read_table(spark, source_dir, "entities"), read_table(spark, source_dir, "client_details"), config)
    came, went = (valid_epoch(F.col(c)) for c in ("activatedAt", "deactivatedAt"))
    month = lambda seconds: F.trunc(epoch_to_local(seconds, config.display_zone), "month")
    served = vehicles.select("clientLoginId", came.alias("came"), went.alias("went")).where("came is not null and (went is null or went > came)")
    # The last second in service is the one before the deactivation.
    spans = served.select("clientLoginId", month(F.col("came")).alias("since"), month(F.col("went") - 1).alias("until"), month(F.col("went")).alias("gone"))
    spans = spans.groupBy("clientLoginId", "since", "until", "gone").agg(F.count(F.lit(1)).alias("n"))
    begin, end = F.greatest("since", F.lit(first)), F.least("until", F.lit(last))
    months = F.explode(F.when(begin <= end, F.sequence(begin, end, F.expr("interval 1 month"))))
    counted = spans.select("*", months.alias("month")).groupBy("clientLoginId", "month")
    in_month = lambda c: F.sum(F.when(F.col(c) == F.col("month"), F.col("n")).otherwise(0))
    return counted.agg(F.sum("n").alias("vehicles"), in_month("since").alias("started"), in_month("gone").alias("ended"))


def shared_hardware_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicles that share a tracking device or SIM card with another one, directly or through others, by group.

    A group is named by its smallest vehicle id. Null and placeholder device keys are no devices. Each shared
    key links its vehicles to the smallest of them, so a key of many vehicles makes no more links than vehicles.
    """
    vehicles = read_table(spark, source_dir, "entities").select("entityId", "deviceUniqueId_fk", "simId")
    device = F.when(scrub_placeholder(F.col("deviceUniqueId_fk")).isNotNull(), F.concat(F.lit("device "), "deviceUniqueId_fk"))
    sim = F.concat(F.lit("sim "), F.col("simId").cast("string"))
    keys = vehicles.select("entityId", F.explode(F.array(device, sim)).alias("key")).where("key is not null")
    shared = keys.groupBy("key").agg(F.min("entityId").alias("b"), F.max("entityId").alias("most")).where("b < most").drop("most")
    links = keys.join(shared, "key").select(F.col("entityId").alias("a"), "b", F.col("key").startswith("device ").alias("by_device"))
    flags = links.groupBy(F.col("a").alias("entityId")).agg(F.max("by_device").alias("shares_device"), F.max(~F.col("by_device")).alias("shares_sim"))
    groups = connected_components(links.select("a", "b")).select(F.col("node").alias("entityId"), F.col("root").alias("group_id"))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("vehicles"))
    return groups.join(sizes, "group_id").join(flags, "entityId").select("entityId", "group_id", "vehicles", "shares_device", "shares_sim")
