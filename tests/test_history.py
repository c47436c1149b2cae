"""The profile's history and its publication in buckets, on small made-up rows."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from profilekit.plans import history
from tests.tables import utc

SCHEMA = "entityId bigint, zone string, created_at string, updated_at string"


def test_any_past_profile_can_be_read_back(spark, scratch):
    profiles = [
        [(1, "a"), (1, "a"), (2, "b"), (3, None)],
        [(1, "a"), (2, "c"), (4, "new")],
        [(1, "a"), (1, "a"), (2, "b")],
        [],
    ]
    times = [utc(2024, 1, day) for day in range(1, 5)]
    for at, rows in [*zip(times, profiles, strict=True), (times[3], profiles[3])]:  # the last one twice
        history.record_profile(spark, spark.createDataFrame([(*r, str(at), str(at)) for r in rows], SCHEMA), scratch, at)
    for at, rows in zip(times, profiles, strict=True):
        got = [tuple(r) for r in history.profile_at(spark, scratch, at.replace(hour=5)).collect()]
        assert sorted(got, key=str) == sorted(rows, key=str)
    assert history.profile_at(spark, scratch, utc(2023, 1, 1)).count() == 0


def _files(folder):
    return {str(p): p.stat().st_mtime_ns for p in Path(folder).rglob("*.parquet")}
