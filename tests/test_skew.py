"""A key holding a third of all rows: results stay exact and the hot partition is split."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Window
from pyspark.sql import functions as F

from profilekit.plans import profile as P
from tests.compare import assert_same_rows, spark_result
from tests.tables import table

SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def _hot_tables(spark):
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    vehicles = [
        {"entityId": i, "deviceUniqueId_fk": "hot" if i % 3 == 0 else (None if i % 3 == 1 else f"d{i}")}
        for i in range(3000)
    ]
    history = [
        {"uniqueid": "hot" if i % 3 == 0 else f"d{i}", "updated_at": start + timedelta(minutes=i % 97),
         "created_at": start, "algo_params": f'{{"overallThreshold": {i % 11}}}'}
        for i in range(3000)
    ] + [{"uniqueid": None, "updated_at": start, "created_at": start, "algo_params": '{"overallThreshold": 3}'}]
    return table(spark, "entities", vehicles), table(spark, "vehicle_algo_details", history)


def test_hot_device_key_is_split_and_exact(spark):
    saved = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    for key, value in SKEW_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        vehicles, history = _hot_tables(spark)
        result = P.vehicle_thresholds(vehicles.repartition(8), history.repartition(8))
        rows = spark_result(result)

        order = Window.partitionBy("uniqueid").orderBy(
            F.desc_nulls_last("updated_at"), F.asc_nulls_last("created_at"), F.asc_nulls_last("algo_params")
        )
        latest = history.withColumn("rn", F.row_number().over(order)).where("rn = 1")
        value = F.get_json_object("algo_params", "$.overallThreshold").cast("double")
        brute = vehicles.join(latest, vehicles["deviceUniqueId_fk"].eqNullSafe(latest["uniqueid"]), "left").select(
            "entityId",
            "deviceUniqueId_fk",
            F.coalesce(value, F.lit(12.0)).alias("overallThreshold"),
            F.col("rn").isNotNull().alias("has_settings"),
        )
        assert_same_rows(rows, spark_result(brute))
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert "isSkewJoin=true" in plan or "skew=true" in plan
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
