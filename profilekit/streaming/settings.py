"""Streaming maintenance of the latest settings per device and of every vehicle's threshold.

The settings history is read as a file stream with its declared schema. A streaming aggregation
keeps, per device key, the row that currently wins the settings order (newest update, oldest
creation, nulls last, smallest document). There is no watermark: a late backfill is compared like
any other row and never dropped, and the state holds one row per device.

Each micro-batch's changed devices are appended to a changelog folder, one sub-folder per batch
id. A replayed batch overwrites its own sub-folder, so together with the query's checkpoint a
restart neither loses nor double-counts rows. The work per batch is proportional to the rows that
arrived, never to the size of the vehicle table: vehicles meet the maintained device state in one
batch join when the vehicle view is read. Readers take the newest batch per key. Documents are
only read there, so a malformed document that is later superseded never fails the stream.

The changelog is compacted without deleting anything: every ``compact_every`` batches the current
state is written as a snapshot folder ``snapshots/through=<batch id>``; readers take the newest
snapshot plus only the batches after it (partition pruning on ``batch_id``), so reads stay
proportional to the device count, not to the stream's whole history.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilekit.functions.codes import DEFAULT_THRESHOLD, fill_default
from profilekit.functions.documents import with_document_number
from profilekit.operators.joins import key_match
from profilekit.operators.versions import latest_per_key, newest
from profilekit.plans.profile import SETTINGS_ORDER
from profilekit.session import source_folder
from profilekit.sources.schemas import schema_of
from profilekit.sources.tables import read_table, table_path

# The state holds a whole document for each device, so it is kept on disk and not on the heap.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

SETTINGS_COLUMNS = ("uniqueid", "updated_at", "created_at", "algo_params")


def settings_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The settings history at ``path`` (a Parquet file or folder) as a stream."""
    reader = spark.readStream.schema(schema_of("vehicle_algo_details"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        # A single-file table: watch its folder for that file name only.
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def winning_settings(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: the currently winning settings row per device key."""
    return latest_per_key(stream.select(*SETTINGS_COLUMNS), ["uniqueid"], SETTINGS_ORDER)


def _batch_writer(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        devices = batch.withColumn("batch_id", F.lit(batch_id))
        devices.write.mode("overwrite").parquet(f"{root}/devices/batch_id={batch_id}")

    return write


@contextmanager
def with_state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB; a stream takes a copy of the session's settings."""
    previous = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, previous)


def run_settings_stream(
    spark: SparkSession,
    source: str,
    root: str,
    max_files_per_trigger: int | None = None,
    compact_every: int = 20,
) -> None:
    """Process every settings row available at ``source`` and stop (``availableNow`` trigger).

    ``root`` holds the query checkpoint and the device changelog; rerunning with the same root
    resumes where the previous run stopped. When ``compact_every`` or more batches have arrived
    since the last snapshot, a new snapshot of the current state is written.
    """
    updates = winning_settings(settings_stream(spark, source, max_files_per_trigger))
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(_batch_writer(root))
        .trigger(availableNow=True)
    )
    with with_state_on_disk(spark):
        query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    compact_if_due(spark, root, compact_every)


def _batch_ids(spark: SparkSession, folder: str, prefix: str, finished: bool = False) -> list[int]:
    """Numbers of the folders with a prefix; with ``finished``, only of those written to the end."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if finished and not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        if status.isDirectory() and name.startswith(prefix):
            ids.append(int(name[len(prefix):]))
    return ids


def _last_batch(spark: SparkSession, root: str) -> int | None:
    ids = _batch_ids(spark, f"{root}/devices", "batch_id=")
    return max(ids) if ids else None


def _last_snapshot(spark: SparkSession, root: str) -> int | None:
    ids = _batch_ids(spark, f"{root}/snapshots", "through=", finished=True)
    return max(ids) if ids else None


def compact_if_due(spark: SparkSession, root: str, every: int) -> None:
    """Write a snapshot when ``every`` or more batches have arrived since the last one."""
    latest, snapshot = _last_batch(spark, root), _last_snapshot(spark, root)
    if latest is not None and latest - (snapshot if snapshot is not None else -1) >= every:
        compact(spark, root)


def compact(spark: SparkSession, root: str) -> None:
    """Write the current state per device as a snapshot through the last finished batch."""
    latest = _last_batch(spark, root)
    if latest is None or latest == _last_snapshot(spark, root):
        return
    rows = _current_rows(spark, root, through=latest, keep_batch=True)
    rows.write.mode("overwrite").parquet(f"{root}/snapshots/through={latest}")


def _current_rows(spark: SparkSession, root: str, through: int | None = None, keep_batch: bool = False) -> DataFrame:
    """Newest row per device: the newest snapshot plus the batches after it (up to ``through``)."""
    snapshot = _last_snapshot(spark, root)
    if through is not None and snapshot is not None and snapshot > through:
        snapshot = None
    changes = spark.read.parquet(f"{root}/devices")
    if snapshot is not None:
        changes = changes.where(F.col("batch_id") > snapshot)
    if through is not None:
        changes = changes.where(F.col("batch_id") <= through)
    if snapshot is not None:
        base = spark.read.parquet(f"{root}/snapshots/through={snapshot}")
        changes = base.unionByName(changes.select(*base.columns))
    latest = latest_per_key(changes, ["uniqueid"], [newest("batch_id")])
    return latest if keep_batch else latest.drop("batch_id")


def rows_before(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """Newest row per device of the batches before ``batch_id``; none without such batches."""
    if any(earlier < batch_id for earlier in _batch_ids(spark, f"{root}/devices", "batch_id=")):
        return _current_rows(spark, root, through=batch_id - 1)
    return None


def current_settings(spark: SparkSession, root: str) -> DataFrame:
    """The maintained settings row per device key, with its threshold read strictly."""
    latest = _current_rows(spark, root).select(*SETTINGS_COLUMNS)
    return with_document_number(latest, "algo_params", "overallThreshold")


def current_vehicle_thresholds(
    spark: SparkSession, root: str, vehicles: DataFrame, default: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Every vehicle with the threshold of its device's maintained settings (``default`` without).

    One batch join of the vehicles with the per-device state, null device keys matching null.
    """
    devices = _current_rows(spark, root).select(F.col("uniqueid").alias("__key"), "algo_params")
    devices = with_document_number(devices, "algo_params", "__threshold").withColumn("__found", F.lit(True))
    joined = vehicles.select("entityId", "deviceUniqueId_fk").join(
        devices, key_match(F.col("deviceUniqueId_fk"), F.col("__key"), True), "left"
    )
    return joined.select(
        "entityId",
        "deviceUniqueId_fk",
        F.when(F.col("__found"), fill_default(F.col("__threshold"), default))
        .otherwise(F.lit(float(default)))
        .alias("overallThreshold"),
        F.coalesce(F.col("__found"), F.lit(False)).alias("has_settings"),
    )


def streaming_latest_settings(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stream the settings history and return each device's maintained current settings row.

    The next call for the same source takes only files that arrived since.
    """
    root = root or source_folder(spark, "streams", source_dir)
    run_settings_stream(spark, table_path(source_dir, "vehicle_algo_details"), root)
    return current_settings(spark, root)


def streaming_vehicle_thresholds(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stream the settings history against the static vehicle table; return every vehicle's
    maintained threshold."""
    root = root or source_folder(spark, "streams", source_dir)
    vehicles = read_table(spark, source_dir, "entities").select("entityId", "deviceUniqueId_fk")
    run_settings_stream(spark, table_path(source_dir, "vehicle_algo_details"), root)
    return current_vehicle_thresholds(spark, root, vehicles)
