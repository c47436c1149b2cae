"""Latest version per key: one row per key chosen by an ordering, without a global sort.

Both plans reduce a hot key before the shuffle, so a key holding a third of all rows reaches the
reducer as one row per map task instead of as one huge group:

* the default is ``row_number() = 1`` over a window; Spark plans it with a partial
  ``WindowGroupLimit`` ahead of the exchange that keeps only each task's best row per key;
* when the number of rows per key is requested too, or the input is a stream (where such windows are not available), the choice is an aggregation (``min_by`` over a
  sort key) that is combined map-side and, on a stream, kept as state per key. Descending order on
  strings is only available on the window plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType, TimestampNTZType, TimestampType


@dataclass(frozen=True)
class Order:
    """One sort key: ``column`` newest/largest first when ``descending``; nulls always last."""

    column: str
    descending: bool = False


def newest(column: str) -> Order:
    return Order(column, descending=True)


def oldest(column: str) -> Order:
    return Order(column, descending=False)


def _sortable(df: DataFrame, order: Order) -> Column:
    col = F.col(f"`{order.column}`")
    dtype = df.schema[order.column].dataType
    if not order.descending:
        return col
    if isinstance(dtype, TimestampType):
        return -F.unix_micros(col)
    if isinstance(dtype, TimestampNTZType):
        return -F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), col)
    if isinstance(dtype, DateType):
        return -F.unix_date(col)
    if isinstance(dtype, NumericType):
        return -col
    if isinstance(dtype, StringType):
        raise TypeError(f"descending order on string column {order.column!r} is not supported")
    raise TypeError(f"cannot order by {order.column!r} of type {dtype.simpleString()}")


def sort_key(df: DataFrame, orders: Sequence[Order]) -> Column:
    """A struct whose ascending order is the requested order, nulls last for every key."""
    fields = []
    for i, order in enumerate(orders):
        fields.append(F.col(f"`{order.column}`").isNull().alias(f"n{i}"))
        fields.append(_sortable(df, order).alias(f"v{i}"))
    return F.struct(*fields)


def _window_order(order: Order) -> Column:
    col = F.col(f"`{order.column}`")
    return col.desc_nulls_last() if order.descending else col.asc_nulls_last()


def _first_in_window(df: DataFrame, keys: Sequence[str], orders: Sequence[Order]) -> DataFrame:
    window = Window.partitionBy(*[F.col(f"`{k}`") for k in keys]).orderBy(*[_window_order(o) for o in orders])
    payload = [c for c in df.columns if c not in keys]
    ranked = df.withColumn("__rank", F.row_number().over(window))
    return ranked.where(F.col("__rank") == 1).select(*[F.col(f"`{c}`") for c in list(keys) + payload])


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    orders: Sequence[Order],
    count_as: str | None = None,
) -> DataFrame:
    """One row per distinct key (null keys form one group): the first row in ``orders``.

    Returns the key columns followed by the chosen row's other columns, plus the number of rows of
    the key as ``count_as`` when given. Rows that tie on every order key are interchangeable, so
    callers add enough tie-breakers for a deterministic result.
    """
    payload = [c for c in df.columns if c not in keys]
    if count_as is None and not df.isStreaming:
        return _first_in_window(df, keys, orders)
    chosen = F.min_by(F.struct(*[F.col(f"`{c}`") for c in payload]), sort_key(df, orders)).alias("__row")
    aggs = [chosen] + ([F.count(F.lit(1)).alias(count_as)] if count_as else [])
    grouped = df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(*aggs)
    cols = [F.col(f"`{k}`") for k in keys] + [F.col(f"__row.`{c}`").alias(c) for c in payload]
    if count_as:
        cols.append(F.col(count_as))
    return grouped.select(*cols)
