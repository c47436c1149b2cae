"""What came last before an event of the same key, and what comes next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profilekit.operators.joins import key_match


def with_neighbours(events: DataFrame, key: str, at: str, marks: DataFrame, mark_key: str, mark_at: str) -> DataFrame:
    """``events`` with ``before``, the key's last row of ``marks`` up to and including ``at``, and ``after``, the time of the next.

    ``before`` is a struct of the mark's time (``at``) and its other columns. Null keys match. A key should not have two
    marks at one time. A key may hold a large part of either side. So both are lined up day by day, and what
    holds at a day's edges comes from one row for each day of the key.
    """
    payload = [F.col(c) for c in marks.columns if c not in (mark_key, mark_at)]
    marked = marks.select(F.col(mark_key).alias("__key"), F.col(mark_at).alias("__at"), F.struct(F.col(mark_at).alias("at"), *payload).alias("__mark"))
    asked = events.select(F.col(key).alias("__key"), F.col(at).alias("__at"), F.struct(*(F.col(f"`{c}`") for c in events.columns)).alias("__event"))
    line = marked.unionByName(asked, allowMissingColumns=True).withColumn("__day", F.unix_date(F.to_date("__at")))

    # At one moment the mark comes first.
    in_day = Window.partitionBy("__key", "__day").orderBy("__at", F.col("__event").isNotNull())
    earlier, later = in_day.rowsBetween(Window.unboundedPreceding, 0), in_day.rowsBetween(1, Window.unboundedFollowing)
    placed = line.select("*", F.last("__mark", True).over(earlier).alias("__before"), F.first("__mark", True).over(later)["at"].alias("__after"))

    days = line.groupBy("__key", "__day").agg(F.min_by("__mark", F.col("__mark.at")).alias("first"), F.max_by("__mark", F.col("__mark.at")).alias("last"))
    across = Window.partitionBy("__key").orderBy("__day")
    days = days.select(
        F.col("__key").alias("__own"), F.col("__day").alias("__own_day"),
        F.last("last", True).over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("__carried"),
        F.first("first", True).over(across.rowsBetween(1, Window.unboundedFollowing))["at"].alias("__later"),
    )
    same = key_match(F.col("__key"), F.col("__own"), True) & F.col("__day").eqNullSafe(F.col("__own_day"))
    found = placed.where(F.col("__event").isNotNull()).join(days, same, "left")
    return found.select("__event.*", F.coalesce("__before", "__carried").alias("before"), F.coalesce("__after", "__later").alias("after"))
