"""The profile's history: every row with the time it was published from and until, so that any past profile can be read."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profilekit.functions.times import instant_literal
from profilekit.plans.incremental import profile_changes
from profilekit.plans.publish import path_exists
from profilekit.sources.tables import table_path

STAMPS = ("created_at", "updated_at")
NOT_CONTENT = ("vehicle", "operation", "copies", "at")


def row_versions(changes: DataFrame) -> DataFrame:
    """Rows with ``valid_from``, ``valid_to`` (null: still published) and ``copies``, from the changes of every refresh.

    ``changes`` is what ``profile_changes`` gives, with ``at``, the refresh's time. A row whose number of copies
    changes, or that comes back, has a version for each stretch.
    """
    content = [c for c in changes.columns if c not in NOT_CONTENT]
    step = F.when(F.col("operation") == "insert", F.col("copies")).otherwise(-F.col("copies"))
    by = Window.partitionBy(*(F.col(f"`{c}`") for c in content)).orderBy("at")
    versions = changes.select(*content, F.col("at").alias("valid_from"), F.lead("at").over(by).alias("valid_to"), F.sum(step).over(by).alias("number"))
    return versions.where("number > 0").select("entityId", "valid_from", "valid_to", F.col("number").alias("copies"), *(c for c in content if c != "entityId"))


def rows_at(versions: DataFrame, at: datetime) -> DataFrame:
    """The rows that were published at a moment, as often as they were."""
    then = instant_literal(at)
    valid = versions.where((F.col("valid_from") <= then) & (F.col("valid_to").isNull() | (F.col("valid_to") > then)))
    content = [c for c in versions.columns if c not in ("valid_from", "valid_to", "copies")]
    return valid.withColumn("__copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*content)


def record_profile(spark: SparkSession, profile: DataFrame, root: str, at: datetime) -> None:
    """Adds a published profile to the history under ``root``: only what changed since the one before ``at`` is written.

    Refreshes are recorded in the order of their times. Recording one again replaces its changes by the same ones.
    """
    folder, profile = f"{root.rstrip('/')}/changes", profile.drop(*STAMPS)
    before = profile.limit(0)
    if path_exists(spark, folder):
        earlier = spark.read.parquet(folder).drop("refresh").where(F.col("at") < instant_literal(at))
        before = rows_at(row_versions(earlier), at).select(*profile.columns)
    micros = (at - datetime(1970, 1, 1, tzinfo=timezone.utc)).total_seconds() * 1_000_000
    changes = profile_changes(before, profile).withColumn("at", instant_literal(at))
    changes.write.mode("overwrite").parquet(f"{folder}/refresh={micros:.0f}")


def profile_at(spark: SparkSession, root: str, at: datetime) -> DataFrame:
    """The profile as it was published at ``at``, without the refresh's stamps."""
    return rows_at(row_versions(spark.read.parquet(f"{root.rstrip('/')}/changes").drop("refresh")), at)


def profile_row_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every row of the folder's two published profiles, with the refreshes it was valid from and until."""
    earlier, later = (spark.read.parquet(table_path(source_dir, f"vehicle_profile_{x}")) for x in ("earlier", "later"))
    stamped = lambda changes, profile: changes.join(F.broadcast(profile.agg(F.max("created_at").alias("at"))))  # one row
    first, second = earlier.drop(*STAMPS), later.drop(*STAMPS)
    changes = stamped(profile_changes(first.limit(0), first), earlier).unionByName(stamped(profile_changes(first, second), later))
    return row_versions(changes)
