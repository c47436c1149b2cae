"""Jobs that were stopped half-way, and sources that lack columns."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest

from profilekit.plans.refresh import incremental_sync_checkpoint, refresh_profile
from profilekit.sources.tables import MissingColumnsError, read_table
from profilekit.streaming import settings


def test_missing_source_column_is_named(spark, scratch):
    spark.range(3).selectExpr("id as entityId").write.parquet(f"{scratch}/entities.parquet")
    with pytest.raises(MissingColumnsError, match="entities.*deviceUniqueId_fk"):
        read_table(spark, scratch, "entities")


def test_unfinished_snapshot_is_ignored_and_rebuilt(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001/vehicle_algo_details.parquet"
    settings.run_settings_stream(spark, source, scratch)
    devices = settings.current_settings(spark, scratch).count()
    os.makedirs(f"{scratch}/snapshots/through=0")  # as a stopped write leaves it
    assert settings.current_settings(spark, scratch).count() == devices
    settings.compact(spark, scratch)
    assert os.path.exists(f"{scratch}/snapshots/through=0/_SUCCESS")
    assert settings.current_settings(spark, scratch).count() == devices


def test_sync_resumes_after_a_refresh_and_retries(spark, data_dir, scratch):
    folder, at = f"{data_dir}/sf0.001", datetime(2026, 1, 1, tzinfo=timezone.utc)
    early = datetime(2000, 1, 1, tzinfo=timezone.utc)
    first = incremental_sync_checkpoint(spark, folder, scratch, mark=early, run_ts=at).collect()
    again = incremental_sync_checkpoint(spark, folder, scratch, mark=early, run_ts=at)
    assert first and {r.changed_rows for r in again.collect()} == {first[0].changed_rows}
    assert refresh_profile(spark, folder, scratch).count() == 1
    assert incremental_sync_checkpoint(spark, folder, scratch).count() == 0
