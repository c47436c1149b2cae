"""Readers for source snapshots: Parquet folders and JDBC tables or queries.

Every reader applies the declared schema, so Catalyst can prune columns and push filters into the
scan (Parquet ``ReadSchema``/``PushedFilters``, or the JDBC ``SELECT`` and ``WHERE``).
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, fields, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from profilekit.sources.schemas import SECOND_DATABASE_TABLES, SOURCE_TABLES, schema_of


class MissingColumnsError(ValueError):
    """Raised when a source table lacks declared columns."""


def table_path(source_dir: str, table: str) -> str:
    """Location of a table's snapshot: one Parquet dataset per table, named ``<table>.parquet``."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


#: The state of each path whose files have all declared columns.
_checked: dict[str, tuple[int, int]] = {}


def _state(spark: SparkSession, path: str) -> tuple[int, int]:
    """When a file or folder last changed, and a file's size; zeros where the store does not say."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return 0, 0
    status = fs.getFileStatus(hpath)
    return status.getModificationTime(), status.getLen()


def _checker(spark: SparkSession, source_dir: str, table: str) -> Callable[[], None] | None:
    """What opens a table's files and fails if they lack a declared column; None if they passed and did not change since."""
    path = table_path(source_dir, table)
    state = _state(spark, path)
    if any(state) and _checked.get(path) == state:
        return None

    def check() -> None:
        require_columns(spark.read.parquet(path).columns, schema_of(table), table)
        _checked[path] = state

    return check


def _read_checked(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.schema(schema_of(table)).parquet(table_path(source_dir, table))


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Full snapshot of one table from a folder of Parquet datasets, with its declared schema.

    Fails if the files lack a declared column: Spark would read it as nulls. Files that passed are not
    opened again until they change.
    """
    if check := _checker(spark, source_dir, table):
        check()
    return _read_checked(spark, source_dir, table)


def require_columns(columns: list[str], schema: StructType, table: str) -> None:
    """Raises ``MissingColumnsError`` for declared columns that are not there, ignoring case."""
    there = {c.lower() for c in columns}
    if missing := [f.name for f in schema.fields if f.name.lower() not in there]:
        raise MissingColumnsError(f"table {table} lacks the columns {', '.join(missing)}")


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Full snapshot of a database table, read in parallel slices of ``partition_column``.

    With a partition column and bounds, each of ``num_partitions`` tasks reads one range, so a large
    table is never pulled through a single connection. Only the columns and filters the plan needs
    reach the database. The result is conformed to the declared schema when the table has one.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("fetchsize", str(fetch_size))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or num_partitions is None:
            raise ValueError("a partition column needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    df = reader.load()
    base = table.split(".")[-1]
    if not _declared(base):
        return df
    require_columns(df.columns, schema_of(base), base)
    return conform(df, schema_of(base))


def jdbc_bounds(
    spark: SparkSession, url: str, table: str, column: str, properties: dict[str, str] | None = None
) -> tuple[int | None, int | None]:
    """Smallest and largest value of an integer column, computed inside the database.

    Used to cut a table into ``numPartitions`` equal ranges for ``read_jdbc_table``; only the one
    aggregate row travels.
    """
    bounds = read_jdbc_query(
        spark, url, f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}", properties
    ).first()
    return bounds["lo"], bounds["hi"]


def read_jdbc_query(
    spark: SparkSession,
    url: str,
    query: str,
    properties: dict[str, str] | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Result of a query evaluated inside the source database (for example a top-1 subquery)."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    df = reader.load()
    return conform(df, schema) if schema is not None else df


def _declared(table: str) -> bool:
    return table in SOURCE_TABLES


def _case_insensitive(df: DataFrame, name: str) -> Column | None:
    for existing in df.columns:
        if existing.lower() == name.lower():
            return F.col(f"`{existing}`")
    return None


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Shape ``df`` to ``schema``: the declared columns in order, cast to their types.

    Columns missing from ``df`` become typed nulls, so an empty or narrower source still yields the
    declared schema; names match case-insensitively, because databases differ in how they fold them.
    """
    cols = []
    for field in schema.fields:
        found = _case_insensitive(df, field.name)
        value = found if found is not None else F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


@dataclass(frozen=True)
class SourceTables:
    """The nine source tables of one extract, as lazy DataFrames."""

    entities: DataFrame
    client_details: DataFrame
    sim_details: DataFrame
    service_providers: DataFrame
    device_details: DataFrame
    device_models: DataFrame
    fuel_calibration_detail: DataFrame
    users: DataFrame
    vehicle_algo_details: DataFrame

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(f.name, getattr(self, f.name)) for f in fields(self)]

    def with_table(self, name: str, df: DataFrame) -> SourceTables:
        return replace(self, **{name: df})


def load_sources(spark: SparkSession, source_dir: str, second_source_dir: str | None = None) -> SourceTables:
    """All nine tables from folders of Parquet snapshots, each with its declared schema.

    The tables of the second database (staff users and the settings history) are read from
    ``second_source_dir`` when given, else from ``source_dir`` as well.
    """
    second = second_source_dir or source_dir

    folders = {name: second if name in SECOND_DATABASE_TABLES else source_dir for name in SOURCE_TABLES}
    checks = [check for name, folder in folders.items() if (check := _checker(spark, folder, name))]
    if checks:
        with ThreadPoolExecutor(len(checks)) as several:
            list(several.map(lambda check: check(), checks))
    return SourceTables(**{name: _read_checked(spark, folder, name) for name, folder in folders.items()})


#: Each device's current settings row, chosen inside the database: newest update, then oldest creation,
#: nulls last in both, then the smallest document.
CURRENT_SETTINGS_QUERY = """
SELECT uniqueid, algo_params, updated_at, created_at
FROM (
  SELECT uniqueid, algo_params, updated_at, created_at, ROW_NUMBER() OVER (
    PARTITION BY uniqueid
    ORDER BY CASE WHEN updated_at IS NULL THEN 1 ELSE 0 END, updated_at DESC,
             CASE WHEN created_at IS NULL THEN 1 ELSE 0 END, created_at, algo_params
  ) AS place
  FROM vehicle_algo_details
) AS ranked
WHERE place = 1
"""

#: Integer columns by which large tables are read in slices.
SLICE_COLUMNS = {
    "entities": "entityId", "client_details": "id", "sim_details": "id", "device_details": "id", "fuel_calibration_detail": "id",
}


def load_database_sources(
    spark: SparkSession,
    url: str,
    second_url: str,
    properties: dict[str, str] | None = None,
    second_properties: dict[str, str] | None = None,
    slices: int = 16,
    settings_query: str = CURRENT_SETTINGS_QUERY,
) -> SourceTables:
    """All nine tables from the two databases, for ``refresh_tables``.

    Large tables are read in ``slices`` ranges of their key. The settings history is by far the longest table and a
    profile needs one row of each device, so the second database evaluates ``settings_query`` and sends only those.
    """
    tables = {}
    for name in SOURCE_TABLES:
        second = name in SECOND_DATABASE_TABLES
        source, options = (second_url, second_properties) if second else (url, properties)
        if name == "vehicle_algo_details":
            tables[name] = read_jdbc_query(spark, source, settings_query, options, schema_of(name))
            continue
        cut = {}
        if column := SLICE_COLUMNS.get(name):
            low, high = jdbc_bounds(spark, source, name, column, options)
            if low is not None:
                cut = {"partition_column": column, "lower_bound": low, "upper_bound": high + 1, "num_partitions": slices}
        tables[name] = read_jdbc_table(spark, source, name, options, **cut)
    return SourceTables(**tables)
