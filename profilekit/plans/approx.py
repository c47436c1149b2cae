"""Approximate fleet-scale statistics: sketches instead of exact distinct counts and sorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilekit.plans import jobs

# HyperLogLog precision: 2^14 buckets, a relative standard error of about 0.8%.
HLL_LG_K = 14

# Rank accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_devices_per_partner(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per reseller partner: estimated distinct device keys of its clients' vehicles, exact pairs.

    Vehicles are first folded into one HyperLogLog sketch and one count per client login, so the
    join to client records moves one small row per login instead of every vehicle; a login holding
    a large fleet is therefore no hot spot. Sketches are then merged per partner.
    """
    vehicles = jobs._read(spark, source_dir, "entities").where(F.col("clientLoginId").isNotNull())
    # The sketch ignores empty strings, so every key gets a one-character prefix (a 1:1 mapping).
    device = F.concat(F.lit("#"), F.col("deviceUniqueId_fk"))
    per_login = vehicles.groupBy("clientLoginId").agg(
        F.hll_sketch_agg(device, HLL_LG_K).alias("sketch"), F.count(F.lit(1)).alias("n")
    )
    clients = jobs._read(spark, source_dir, "client_details").where(F.col("loginId").isNotNull())
    pairs = clients.select("loginId", "partnerLoginId").join(
        per_login, F.col("loginId") == F.col("clientLoginId"), "inner"
    )
    merged = pairs.groupBy("partnerLoginId").agg(
        F.hll_union_agg("sketch", True).alias("sketch"), F.sum("n").alias("vehicles")
    )
    return merged.select(
        "partnerLoginId",
        F.hll_sketch_estimate("sketch").cast("double").alias("approx_devices"),
        F.col("vehicles").cast("long").alias("vehicles"),
    )


def approx_threshold_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of current vehicle thresholds, and the count."""
    thresholds = jobs.vehicle_threshold(spark, source_dir)
    q = F.percentile_approx("overallThreshold", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return thresholds.agg(q.alias("q"), F.count(F.lit(1)).alias("vehicles")).select(
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"), "vehicles"
    )
