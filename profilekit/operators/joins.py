"""Enrichment joins: equi-joins with optional null-key matching, clash suffixes and lookups.

Join strategy is left to Catalyst and AQE: sort-merge by default, broadcast when a side is small,
skewed partitions split at run time.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

def key_match(left: Column, right: Column, match_nulls: bool) -> Column:
    """Equality of join keys; with ``match_nulls`` a null key matches a null key."""
    return left.eqNullSafe(right) if match_nulls else left == right


def key_pair_names(key: str) -> tuple[str, str]:
    """Names of the null-safe key pair of ``key``: its value with nulls replaced, and a null flag."""
    return f"__{key}_v", f"__{key}_n"


def with_key_pair(df: DataFrame, key: str, name: str | None = None) -> DataFrame:
    """``df`` with the null-safe key pair of column ``key`` (named after ``name``, default ``key``).

    The pair (value with nulls replaced by a typed default, is-null flag) is equal for two rows
    exactly when their keys are equal or both null, and it is the form Spark itself hashes for
    ``<=>`` joins. Grouping by the pair and joining on it lets a join reuse the grouping's
    partitioning instead of shuffling the grouped side again. Existing pair columns are kept.
    """
    value, is_null = key_pair_names(name or key)
    if value in df.columns:
        return df
    col = F.col(f"`{key}`")
    dtype = df.schema[key].dataType
    default = F.lit("") if isinstance(dtype, StringType) else F.lit(0).cast(dtype)
    return df.withColumns({value: F.coalesce(col, default), is_null: col.isNull()})


def with_suffix(right: DataFrame, left: DataFrame, suffix: str, keep: Iterable[str] = ()) -> DataFrame:
    """Rename the columns of ``right`` that clash with ``left`` by appending ``suffix``."""
    keep = set(keep)
    clashes = {c: c + suffix for c in right.columns if c in left.columns and c not in keep}
    return right.withColumnsRenamed(clashes) if clashes else right


def enrich(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    how: str = "left",
    suffix: str = "_right",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``right`` onto ``left`` on one key, keeping every column of both sides.

    On a name clash the left column keeps its name and the right one gets ``suffix``. When both keys
    have the same name the key appears once (the left one). With ``match_nulls`` null keys match each
    other. The right key is not required to be unique: duplicate right keys multiply left rows.
    """
    same_key = left_on == right_on
    renamed = with_suffix(right, left, suffix)
    right_key = right_on + suffix if same_key else renamed.columns[right.columns.index(right_on)]
    l, r = left.alias("__l"), renamed.alias("__r")
    joined = l.join(r, key_match(F.col(f"__l.`{left_on}`"), F.col(f"__r.`{right_key}`"), match_nulls), how)
    cols = [F.col(f"__l.`{c}`") for c in left.columns]
    cols += [F.col(f"__r.`{c}`") for c in renamed.columns if not (same_key and c == right_key)]
    return joined.select(*cols)


def resolve_label(
    df: DataFrame,
    column: str,
    lookup: DataFrame,
    key: str,
    label: str,
    output: str | None = None,
) -> DataFrame:
    """Replace the id in ``column`` by the ``label`` of the ``lookup`` row whose ``key`` equals it.

    An id that is null or has no lookup row becomes null. ``lookup`` must be unique on ``key``;
    row count and order of columns are kept. The result is written to ``output`` (default: in place).
    """
    target = output or column
    right = lookup.select(F.col(key).alias("__key"), F.col(label).alias("__label"))
    joined = df.join(right, F.col(column) == F.col("__key"), "left")
    cols = [F.col("__label").alias(target) if c == column else F.col(f"`{c}`") for c in df.columns]
    if output and output != column:
        cols = [F.col(f"`{c}`") for c in df.columns if c != output] + [F.col("__label").alias(target)]
    return joined.select(*cols)
