"""Alerts on changed fuel-alert thresholds, raised once while settings stream in.

Each device has a state of its own: the threshold last seen and when it was set. Rows of a micro-batch are put
in the order of their update times first. A row older than the device's state changes nothing that is in force,
so it raises no alert.

The states are a table. Each micro-batch adds those of its devices in a folder of its own number, and now and then a
snapshot sums them up. So one sort of a micro-batch serves all its devices, however many there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profilekit.functions.codes import DEFAULT_THRESHOLD, fill_default
from profilekit.functions.documents import json_number
from profilekit.plans.quality import settings_problems, split_on_reason
from profilekit.session import source_folder
from profilekit.sources.tables import table_path
from profilekit.streaming.settings import compact_if_due, rows_before, settings_stream


def threshold_steps(new: DataFrame, known: DataFrame | None) -> DataFrame:
    """The thresholds that ``new`` rows put in force, each with the device's ``previous`` one, and whether it is the ``last``.

    ``known`` has the state of each device: ``uniqueid``, ``at`` and ``threshold``. Of rows with one update time, the
    first created counts.
    """
    rows = new.withColumn("is_new", F.lit(True))
    if known is not None:
        rows = rows.unionByName(known.withColumn("is_new", F.lit(False)), allowMissingColumns=True)
    # A device's state comes first, then its new rows.
    order = Window.partitionBy("uniqueid").orderBy("is_new", "at", F.asc_nulls_last("created"), "threshold")
    state_at = F.first(F.when(~F.col("is_new"), F.col("at"))).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("state_at", state_at).withColumn("at_before", F.lag("at").over(order))
    late = F.col("is_new") & (F.col("at") <= F.col("state_at"))
    rows = rows.where(~F.coalesce(late | (F.col("at") == F.col("at_before")), F.lit(False)))
    steps = rows.withColumn("previous", F.lag("threshold").over(order)).withColumn("last", F.lead("at").over(order).isNull())
    return steps.where("is_new").select("uniqueid", "at", "previous", "threshold", "last")


def run_alert_stream(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None, compact_every: int = 20) -> None:
    """Raises the alerts for every settings row at ``source`` that earlier runs with the same ``root`` have not seen.

    Each micro-batch writes its alerts and states to folders of its own number, so one that runs again replaces itself.
    """
    history = settings_stream(spark, source, max_files_per_trigger).where("updated_at is not null")
    valid = split_on_reason(settings_problems(history), failing=False)
    settings = valid.select(
        "uniqueid", F.unix_micros("updated_at").alias("at"), F.unix_micros("created_at").alias("created"),
        fill_default(json_number(F.col("algo_params")), DEFAULT_THRESHOLD).alias("threshold"),
    )

    def write(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        known = rows_before(session, root, number)
        steps = threshold_steps(batch, known).persist()
        alerts = steps.where("previous != threshold").select("uniqueid", F.timestamp_micros("at").alias("changed_at"), "previous", "threshold")
        alerts.write.mode("overwrite").parquet(f"{root}/alerts/batch={number}")
        steps.where("last").select("uniqueid", "at", "threshold").write.mode("overwrite").parquet(f"{root}/devices/batch_id={number}")
        steps.unpersist()
        compact_if_due(session, root, compact_every)

    query = settings.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(write).trigger(availableNow=True).start()
    query.awaitTermination()


def threshold_change_alerts(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Streams the settings history and returns all alerts so far: device, time, previous and new threshold.

    The first threshold of a device is no change. Settings without an update time or with an invalid document do not
    count. The next call for the same source takes only files that arrived since.
    """
    root = root or source_folder(spark, "threshold-alerts", source_dir)
    run_alert_stream(spark, table_path(source_dir, "vehicle_algo_details"), root)
    return spark.read.parquet(f"{root}/alerts").drop("batch")
