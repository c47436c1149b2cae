"""Declared schemas and readers for the profile's source tables."""

from profilekit.sources.schemas import SCHEMAS, schema_of
from profilekit.sources.tables import (
    SourceTables,
    conform,
    jdbc_bounds,
    load_sources,
    read_jdbc_query,
    read_jdbc_table,
    read_table,
)

__all__ = [
    "SCHEMAS",
    "SourceTables",
    "conform",
    "jdbc_bounds",
    "load_sources",
    "read_jdbc_query",
    "read_jdbc_table",
    "read_table",
    "schema_of",
]
