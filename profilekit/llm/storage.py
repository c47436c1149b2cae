"""Intermediate tables that several steps of one job read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from profilekit.session import run_folder


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Writes the rows once, to a new folder in the shared work folder, and reads them back.

    The folder stays: a result that is computed from it may be read at any later time.
    """
    folder = run_folder(rows.sparkSession, purpose)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
