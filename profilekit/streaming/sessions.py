"""Settings edits in sittings: which edits of a device belong together, kept up to date from the stream.

Each micro-batch appends its edits, reduced to keys and hashes, to a folder of its own number, so a batch that
runs again replaces itself. Sittings are worked out when they are read. A late edit may join two of them,
and no edit is ever too late.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilekit.operators.timeline import with_neighbours
from profilekit.session import source_folder
from profilekit.sources.tables import table_path
from profilekit.streaming.settings import settings_stream

PAUSE = timedelta(minutes=30)


def run_edit_stream(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None) -> None:
    """Takes in every settings row at ``source`` that earlier runs with the same ``root`` have not."""
    rows = settings_stream(spark, source, max_files_per_trigger).where("updated_at is not null")
    edits = rows.select("uniqueid", "updated_at", "created_at", F.sha2("algo_params", 256).alias("version"))

    def write(batch: DataFrame, number: int) -> None:
        batch.distinct().write.mode("overwrite").parquet(f"{root}/edits/batch={number}")

    query = edits.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(write).trigger(availableNow=True).start()
    query.awaitTermination()


def edit_sessions(edits: DataFrame, pause: timedelta = PAUSE) -> DataFrame:
    """One row for each sitting: edits of a device of which none is more than ``pause`` after the one before.

    ``edits`` has ``uniqueid``, ``updated_at``, ``created_at`` and ``version``; equal rows are one edit. A sitting is
    known by its last edit, which is each edit's next one that is followed by a longer pause.
    """
    edits = edits.distinct()
    times = edits.select("uniqueid", "updated_at").distinct()
    following = with_neighbours(times, "uniqueid", "updated_at", times, "uniqueid", "updated_at")
    longer = F.unix_micros("after") - F.unix_micros("updated_at") > pause // timedelta(microseconds=1)
    last = following.where(F.col("after").isNull() | longer).select("uniqueid", "updated_at")
    placed = with_neighbours(edits, "uniqueid", "updated_at", last, "uniqueid", "updated_at")
    ended = F.when(F.col("before.at") == F.col("updated_at"), F.col("updated_at")).otherwise(F.col("after"))
    sittings = placed.withColumn("ended_at", ended).groupBy("uniqueid", "ended_at")
    found = sittings.agg(F.min("updated_at").alias("started_at"), F.count(F.lit(1)).alias("edits"), F.count_distinct("version").alias("versions"))
    return found.select("uniqueid", "started_at", "ended_at", "edits", "versions")


def settings_edit_sessions(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Streams the settings history and returns every device's sittings so far.

    The next call for the same source takes only files that arrived since.
    """
    root = root or source_folder(spark, "edit-sessions", source_dir)
    run_edit_stream(spark, table_path(source_dir, "vehicle_algo_details"), root)
    return edit_sessions(spark.read.parquet(f"{root}/edits").drop("batch"))
