"""Scheduled jobs that write: snapshot staging, the profile refresh, publishing, incremental sync
and the settings quarantine.

Folders default to sub-folders of the session's work folder (``spark.checkpoint.dir``); callers
running against real targets pass them explicitly.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilekit.functions.times import epoch_to_timestamp, instant_literal, parse_utc
from profilekit.plans import jobs
from profilekit.plans import profile as P
from profilekit.plans.publish import (
    append_checkpoint,
    checkpoint_rows,
    full_refresh,
    high_water_mark,
    previous_mark,
    remove_own_folder,
    run_timestamp,
    stage,
)
from profilekit.plans.quality import input_checks, row_counts, settings_problems, split_on_reason
from profilekit.session import run_folder, source_folder, work_dir
from profilekit.sources.tables import SourceTables, load_sources, read_table

log = logging.getLogger(__name__)


class InputCheckError(RuntimeError):
    """Raised when a blocking input check fails before a refresh."""


def snapshot_entities(entities: DataFrame) -> DataFrame:
    """The vehicle columns the profile needs, epochs as UTC instants, everything else unchanged."""
    return entities.select(
        *[
            epoch_to_timestamp(F.col(c)).alias(c) if c in P.ENTITY_EPOCHS else F.col(c)
            for c in P.ENTITY_COLUMNS
        ]
    )


def stage_entities_snapshot(spark: SparkSession, source_dir: str, staging: str | None = None) -> DataFrame:
    """Snapshot the vehicle table once for a run, pruned and with instants, and return the copy.

    Everything later in the run reads this copy, so vehicles added to the source while the run is
    going affect neither the profile nor the high-water mark nor the logged counts.
    """
    folder = staging or run_folder(spark, "staging")
    return stage(snapshot_entities(read_table(spark, source_dir, "entities")), f"{folder}/entities")


def refresh_tables(
    sources: SourceTables,
    publish: Callable[[DataFrame], int],
    log_path: str,
    run_ts: datetime | None = None,
    config: P.ProfileConfig = P.ProfileConfig(),
    check_inputs: bool = False,
) -> DataFrame:
    """Build the profile from loaded tables, ``publish`` it and append a checkpoint to the log.

    The tables may come from any reader (files, ``read_jdbc_table``), and ``publish`` may be any
    writer that takes the profile and returns its number of rows, such as ``full_refresh_jdbc`` with
    its other arguments bound. It should leave the previous target alone if the profile fails or is empty.
    Returns the checkpoint row appended by this run (none when no valid high-water mark exists). With
    ``check_inputs`` the input checks run on the same snapshot first: every count is logged and a
    failing blocking check stops the run with a message naming it, before the profile is built.
    """
    run_ts = run_ts or run_timestamp()
    spark = sources.entities.sparkSession
    staging = run_folder(spark, "staging")
    try:
        snapshot = stage(snapshot_entities(sources.entities), f"{staging}/entities")
        tables = sources.with_table("entities", snapshot)

        fetched = dict(tables.items())
        fetched["client_details"] = P.partner_clients(fetched["client_details"], config.partner_id)
        for row in row_counts(fetched).toLocalIterator():
            log.info("Fetched %d rows from %s", row["row_count"], row["table_name"])
        if check_inputs:
            blocking = []
            for row in input_checks(tables).toLocalIterator():
                log.info("Input check %s: %d failing%s", row["check"], row["failing"], " (blocking)" if row["blocking"] else "")
                if row["blocking"] and row["failing"] > 0:
                    blocking.append(f"{row['check']} ({row['failing']})")
            if blocking:
                raise InputCheckError("blocking input checks failed: " + ", ".join(blocking))

        log.info("Wrote %d profile rows", publish(P.build_profile(tables, config, run_ts)))
        rows = checkpoint_rows(high_water_mark(snapshot), P.PIPELINE_NAME, "entities", run_ts)
        return append_checkpoint(rows, log_path, P.PIPELINE_NAME, "entities", run_ts)
    finally:
        remove_own_folder(spark, staging)


def refresh_profile(
    spark: SparkSession,
    source_dir: str,
    target_root: str | None = None,
    run_ts: datetime | None = None,
    config: P.ProfileConfig = P.ProfileConfig(),
    second_source_dir: str | None = None,
    check_inputs: bool = False,
) -> DataFrame:
    """Extract all sources, build the profile, replace the profile folder, append a checkpoint.

    ``refresh_tables`` for folders. The profile is written completely before the target is touched
    and an empty profile is refused, so a failing run leaves the previous target and the checkpoint
    log unchanged.
    """
    root = (target_root or f"{work_dir(spark)}/warehouse").rstrip("/")
    sources = load_sources(spark, source_dir, second_source_dir)
    publish = partial(full_refresh, target=f"{root}/{P.PROFILE_TABLE}")
    return refresh_tables(sources, publish, f"{root}/{P.CHECKPOINT_TABLE}", run_ts, config, check_inputs)


def publish_thresholds_full_refresh(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Publish the partner's vehicle thresholds as a full refresh and return the target's contents."""
    target = target or f"{work_dir(spark)}/published/partner_vehicle_thresholds"
    full_refresh(jobs.partner_vehicle_thresholds(spark, source_dir), target)
    return spark.read.parquet(target)


def parse_mark(spark: SparkSession, text: str) -> datetime:
    """The instant that a mark written as text names; without a zone it is in UTC."""
    micros = spark.range(1).select(F.unix_micros(parse_utc(F.lit(text)))).first()[0]
    if micros is None:
        raise ValueError(f"not a time: {text!r}")
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)


def incremental_sync_checkpoint(
    spark: SparkSession,
    source_dir: str,
    sync_root: str | None = None,
    mark: datetime | str | None = None,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Extract the vehicles changed since the last mark, then append the new checkpoint row.

    The previous mark is ``mark`` when given (a datetime, or text with or without a zone), else the last one recorded in the checkpoint log
    under ``sync_root`` (by default a folder of this source's own), else 2025-01-01 UTC. The changed vehicles are written before the checkpoint
    is appended, so a stop in between repeats the extract on the next run and never skips rows.
    Returns the appended row, or no row when nothing changed.
    """
    run_ts = run_ts or run_timestamp()
    root = (sync_root or source_folder(spark, "sync", source_dir)).rstrip("/")
    log_path = f"{root}/{P.CHECKPOINT_TABLE}"
    if isinstance(mark, str):
        mark = parse_mark(spark, mark)
    since = mark or previous_mark(spark, log_path, P.PIPELINE_NAME, "entities", jobs.DEFAULT_MARK)

    changed = stage(
        jobs.changed_vehicles_since_mark(spark, source_dir, since),
        f"{root}/changed_entities/run={run_ts.strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}",
    )
    summary = changed.agg(
        F.max("updatedAt_entity").alias("last_sync_ts"), F.count(F.lit(1)).alias("changed_rows")
    ).where(F.col("changed_rows") > 0)
    rows = summary.select(
        F.lit(P.PIPELINE_NAME).alias("pipeline_name"),
        F.lit("entities").alias("table_name"),
        "last_sync_ts",
        "changed_rows",
        instant_literal(run_ts).alias("updatedAt"),
    )
    return append_checkpoint(rows, log_path, P.PIPELINE_NAME, "entities", run_ts)


def settings_json_quarantine(spark: SparkSession, source_dir: str, quarantine: str | None = None) -> DataFrame:
    """Set aside every settings row whose document cannot yield a threshold, with the reason.

    Failing rows are written to ``vehicle_algo_details`` in the quarantine folder and returned from
    there; valid rows are passed on unchanged, to ``valid/vehicle_algo_details.parquet``, a source
    table that other jobs can read.
    """
    folder = quarantine or run_folder(spark, "quarantine")
    history = read_table(spark, source_dir, "vehicle_algo_details")
    stage(valid_settings(history), f"{folder}/valid/vehicle_algo_details.parquet")
    return stage(split_on_reason(settings_problems(history), failing=True), f"{folder}/vehicle_algo_details")


def valid_settings(history: DataFrame) -> DataFrame:
    """Settings rows whose document yields a threshold (or validly none), unchanged."""
    return split_on_reason(settings_problems(history), failing=False)
