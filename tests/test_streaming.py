"""Streaming upkeep of the latest settings: any split into batches, late rows and restarts."""

from __future__ import annotations

from pyspark.sql import functions as F

from profilekit.plans import profile as P
from profilekit.sources.tables import read_table
from profilekit.streaming import settings as S
from tests.compare import assert_same_rows, spark_result


def _split(spark, data_dir, folder, parts):
    """Write the settings history as ``parts`` files; the last holds the oldest rows (a backfill)."""
    history = read_table(spark, f"{data_dir}/sf0.001", "vehicle_algo_details")
    ranked = history.withColumn("__part", F.when(F.col("updated_at") < "2023-06-01", parts - 1).otherwise(F.abs(F.hash("algo_params", "uniqueid")) % (parts - 1)))
    for i in range(parts):
        ranked.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(f"{folder}/history/part={i:02d}-data")
    return history


def test_stream_in_batches_equals_batch_view(spark, data_dir, scratch):
    history = _split(spark, data_dir, scratch, 4)
    root = f"{scratch}/state"
    S.run_settings_stream(spark, f"{scratch}/history/*", root, max_files_per_trigger=1)
    batches = spark.read.parquet(f"{root}/devices").select("batch_id").distinct().count()
    assert batches >= 2
    assert_same_rows(spark_result(S.current_settings(spark, root)), spark_result(P.latest_settings(history)))


def test_stream_resumes_after_stop(spark, data_dir, scratch):
    history = read_table(spark, f"{data_dir}/sf0.001", "vehicle_algo_details")
    first, second = history.randomSplit([0.5, 0.5], seed=7)
    first.coalesce(1).write.parquet(f"{scratch}/incoming/a")
    root = f"{scratch}/state"
    vehicles = read_table(spark, f"{data_dir}/sf0.001", "entities").select("entityId", "deviceUniqueId_fk")
    S.run_settings_stream(spark, f"{scratch}/incoming/*", root)
    second.coalesce(1).write.parquet(f"{scratch}/incoming/b")
    S.run_settings_stream(spark, f"{scratch}/incoming/*", root)
    # A third run with no new files changes nothing.
    S.run_settings_stream(spark, f"{scratch}/incoming/*", root)
    assert_same_rows(spark_result(S.current_settings(spark, root)), spark_result(P.latest_settings(history)))
    expected = P.vehicle_thresholds(read_table(spark, f"{data_dir}/sf0.001", "entities"), history)
    assert_same_rows(spark_result(S.current_vehicle_thresholds(spark, root, vehicles)), spark_result(expected))


def test_compacted_state_reads_the_same(spark, data_dir, scratch):
    history = _split(spark, data_dir, scratch, 4)
    root = f"{scratch}/state"
    S.run_settings_stream(spark, f"{scratch}/history/*", root, max_files_per_trigger=1, compact_every=2)
    assert S._last_snapshot(spark, root) is not None
    assert_same_rows(spark_result(S.current_settings(spark, root)), spark_result(P.latest_settings(history)))
