"""Reports on whole tables, column by column: drift between refreshes, dependencies, and shared join keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from profilekit.plans.profile import PARTNER_ID
from profilekit.sources.tables import load_sources, table_path

STAMPS = ("created_at", "updated_at")


def _exact_text(df: DataFrame, column: str) -> Column:
    """A column's values as text that differs where they do; both zeros are one value."""
    value = F.col(f"`{column}`")
    if isinstance(df.schema[column].dataType, (DoubleType, FloatType)):
        value = value + 0.0
    return value.cast("string")


def column_drift(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """For each column of ``later``: its nulls in both tables, values that came or went, and how far the shares moved.

    ``drift`` is half the sum of the differences between each value's shares of all rows, null being one
    value: 0 if nothing moved, 1 if no value is common; null if a table is empty.
    """

    def counted(df: DataFrame, side: str) -> DataFrame:
        values = F.posexplode(F.array(*(_exact_text(df, c) for c in later.columns))).alias("k", "value")
        return df.select(values).groupBy("k", "value").agg(F.count(F.lit(1)).alias(side))

    both = counted(earlier, "n_earlier").unionByName(counted(later, "n_later"), allowMissingColumns=True)
    values = both.groupBy("k", "value").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_earlier", "n_later")))
    known = F.col("value").isNotNull()
    sizes = values.groupBy("k").agg(
        *(F.sum(c).alias(f"all_{c}") for c in ("n_earlier", "n_later")),
        *(F.sum(F.when(known, 0).otherwise(F.col(f"n_{s}"))).alias(f"nulls_{s}") for s in ("earlier", "later")),
        F.count_if(known & (F.col("n_earlier") == 0)).alias("new_values"), F.count_if(known & (F.col("n_later") == 0)).alias("gone_values"),
    )
    share = lambda side: F.try_divide(F.col(f"n_{side}"), F.col(f"all_n_{side}"))
    moved = values.join(sizes.select("k", "all_n_earlier", "all_n_later"), "k").groupBy("k").agg((F.sum(F.abs(share("earlier") - share("later"))) / 2).alias("drift"))
    names = earlier.sparkSession.createDataFrame(list(enumerate(later.columns)), "k int, column_name string")
    out = names.join(sizes, "k", "left").join(moved, "k", "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("nulls_earlier", "nulls_later", "new_values", "gone_values")]
    return out.select("column_name", *counts, "drift")


def profile_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """``column_drift`` between the folder's earlier and later published profile."""
    return column_drift(*(spark.read.parquet(table_path(source_dir, f"vehicle_profile_{x}")).drop(*STAMPS) for x in ("earlier", "later")))


def column_dependencies(rows: DataFrame) -> DataFrame:
    """Pairs of columns of which the first determines the second, with how many of its values repeat.

    Each column divides the rows into groups of equal values. It determines the columns that are constant in
    each group: whose least and greatest value hash are the same. Groups are combined before the shuffle, so
    a value that most rows have is no burden. Values are told apart by 64-bit hashes.
    """
    columns = rows.columns
    # A null's hash is the seed, which a text may have too; so texts get a letter in front.
    hashed = rows.select(F.array(*(F.xxhash64(F.concat(F.lit("="), _exact_text(rows, c))) for c in columns)).alias("all"))
    hashed = hashed.select("all", F.posexplode("all").alias("k", "value"))
    ends = [f(F.col("all")[i]).alias(f"{name}{i}") for i in range(len(columns)) for name, f in (("least", F.min), ("most", F.max))]
    groups = hashed.groupBy("k", "value").agg(F.count(F.lit(1)).alias("n"), *ends)
    same = F.array(*(F.bool_and(F.col(f"least{i}") == F.col(f"most{i}")) for i in range(len(columns))))
    found = groups.groupBy("k").agg(F.count_if(F.col("n") > 1).alias("repeated_values"), same.alias("same"))
    pairs = found.select("k", "repeated_values", F.posexplode("same").alias("other", "holds")).where("holds and k != other")
    name = F.array(*map(F.lit, columns))
    return pairs.select(name[F.col("k")].alias("determinant"), name[F.col("other")].alias("dependent"), "repeated_values")


def profile_column_dependencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """``column_dependencies`` of the folder's later published profile."""
    return column_dependencies(spark.read.parquet(table_path(source_dir, "vehicle_profile_later")).drop(*STAMPS))


# The profile's joins: name, left table and key, right table and key.
JOIN_KEYS = (
    ("client", "entities", "clientLoginId", "client_details", "loginId"),
    ("zonal_manager", "client_details", "zonalManager", "users", "id"),
    ("account_manager", "client_details", "keyAccountManager", "users", "id"),
    ("sim", "entities", "simId", "sim_details", "id"),
    ("carrier", "sim_details", "serviceProviderId", "service_providers", "id"),
    ("calibration", "entities", "entityId", "fuel_calibration_detail", "vehicleId"),
    ("model", "device_details", "deviceModelId", "device_models", "id"),
    ("device", "entities", "deviceUniqueId_fk", "device_details", "uniqueDeviceId"),
    ("settings", "entities", "deviceUniqueId_fk", "vehicle_algo_details", "uniqueid"),
)

# Hashes that a sketch keeps, as a power of two. Estimates are then off by about 0.8% of both sides' keys.
SKETCH_SIZE = 14


def join_key_overlap(spark: SparkSession, source_dir: str, partner_id: int = PARTNER_ID) -> DataFrame:
    """For each join of the profile, about how many different keys either side has, and both have.

    Every table is read once, into a small mergeable sketch for each key column; nothing is joined.
    """
    tables = dict(load_sources(spark, source_dir).items())
    tables["client_details"] = tables["client_details"].where(F.col("partnerLoginId") == partner_id)
    wanted: dict[str, set[str]] = {}
    for _, left, left_key, right, right_key in JOIN_KEYS:
        wanted.setdefault(left, set()).add(left_key)
        wanted.setdefault(right, set()).add(right_key)
    sketches = None
    for table, keys in wanted.items():
        # An empty text would not enter a sketch.
        key = lambda c: F.concat(F.lit("="), F.col(c).cast("string"))
        one = tables[table].agg(*(F.theta_sketch_agg(key(c), SKETCH_SIZE).alias(f"{table}.{c}") for c in sorted(keys)))
        sketches = one if sketches is None else sketches.join(one)  # one row each
    rows = []
    for name, left, left_key, right, right_key in JOIN_KEYS:
        a, b = F.col(f"`{left}.{left_key}`"), F.col(f"`{right}.{right_key}`")
        sizes = [F.theta_sketch_estimate(s) for s in (a, b, F.theta_intersection(a, b))]
        rows.append(F.struct(F.lit(name).alias("join_name"), *(s.alias(c) for s, c in zip(sizes, ("left_keys", "right_keys", "shared_keys"), strict=True))))
    return sketches.select(F.inline(F.array(*rows)))
