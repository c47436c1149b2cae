"""The profile on the six-vehicle fixture, and its refresh and checkpoint behaviour."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from profilekit.plans import profile as P
from profilekit.plans import refresh
from tests.tables import golden_tables, utc, write_tables

CONFIG = P.ProfileConfig(tanker_devices=("dev_b",))
RUN = utc(2026, 6, 1, 12)


def _by_row(df):
    rows = df.orderBy("entityId", "calibration_filename").collect()
    return [r.asDict() for r in rows]


def test_golden_profile(spark):
    profile = P.build_profile(golden_tables(spark), CONFIG, RUN)
    assert len(profile.columns) == 87
    assert profile.columns[:85] == list(P.PROFILE_COLUMNS)
    rows = _by_row(profile)
    assert [r["entityId"] for r in rows] == [1, 2, 2, 3, 4]
    assert [r["status"] for r in rows] == ["Activated", "Deactivated", "Deactivated", "UAT", None]
    assert [r["makerDescription"] for r in rows] == ["tata motors", "m", "m", None, "jcb"]
    assert [r["zonalManager_client"] for r in rows] == ["zm_one", "zm_one", "zm_one", None, None]
    assert [r["keyAccountManager_client"] for r in rows] == ["kam_two", "kam_two", "kam_two", None, None]
    assert [r["service_provider_name"] for r in rows] == ["TelcoA", None, None, None, None]
    assert [r["calibration_filename"] for r in rows] == ["tank.xlsx", "a.XLSX", "b.xlsx", None, None]
    assert [r["calibration_file_encoded"] for r in rows] == [1, 0, 1, 0, 0]
    assert [r["model_name"] for r in rows] == ["M-100", None, None, None, None]
    assert [r["overallThreshold"] for r in rows] == [7.5, 12.0, 12.0, 0.0, 12.0]
    assert [r["is_bowser_vehicle"] for r in rows] == [False, True, True, False, False]
    assert [r["updatedAt_entity"] for r in rows][3] == utc(1970, 1, 1).replace(tzinfo=None)
    assert {r["created_at"] for r in rows} == {r["updated_at"] for r in rows} == {RUN.replace(tzinfo=None)}


def test_null_device_key_matches_null_settings_key(spark):
    extra = [{"uniqueid": None, "updated_at": utc(2024, 1, 1), "created_at": utc(2024, 1, 1), "algo_params": '{"overallThreshold":3}'}]
    profile = P.build_profile(golden_tables(spark, extra), CONFIG, RUN)
    thresholds = {r["entityId"]: r["overallThreshold"] for r in profile.select("entityId", "overallThreshold").collect()}
    assert thresholds[4] == 3.0


def test_profile_ignores_partitioning(spark):
    tables = golden_tables(spark)
    shuffled = tables
    for name, df in tables.items():
        shuffled = shuffled.with_table(name, df.repartition(5))
    a = P.build_profile(tables, CONFIG, RUN).drop("created_at", "updated_at")
    b = P.build_profile(shuffled, CONFIG, RUN).drop("created_at", "updated_at")
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_refresh_replaces_target_and_appends_one_checkpoint(spark, scratch):
    source = write_tables(golden_tables(spark), f"{scratch}/src")
    target = f"{scratch}/warehouse"
    spark.createDataFrame([(1,)], "stale int").write.parquet(f"{target}/{P.PROFILE_TABLE}")
    first = refresh.refresh_profile(spark, source, target, utc(2026, 1, 1), CONFIG).collect()
    assert [(r["pipeline_name"], r["table_name"], r["last_sync_ts"]) for r in first] == [
        ("vehicle_profile_cdc", "entities", utc(2025, 1, 1).replace(tzinfo=None))
    ]
    published = spark.read.parquet(f"{target}/{P.PROFILE_TABLE}")
    assert published.count() == 5 and "stale" not in published.columns
    refresh.refresh_profile(spark, source, target, utc(2026, 1, 2), CONFIG)
    assert spark.read.parquet(f"{target}/{P.PROFILE_TABLE}").count() == 5
    assert spark.read.parquet(f"{target}/{P.CHECKPOINT_TABLE}").count() == 2


def test_incremental_sync_resumes_from_last_mark(spark, scratch):
    source = write_tables(golden_tables(spark), f"{scratch}/src")
    root = f"{scratch}/sync"
    first = refresh.incremental_sync_checkpoint(spark, source, root, mark=utc(2023, 12, 31, 20), run_ts=utc(2026, 1, 1)).collect()
    assert [(r["changed_rows"], r["last_sync_ts"]) for r in first] == [(2, utc(2025, 1, 1).replace(tzinfo=None))]
    again = refresh.incremental_sync_checkpoint(spark, source, root, run_ts=utc(2026, 1, 2)).collect()
    assert again == []
    assert spark.read.parquet(f"{root}/{P.CHECKPOINT_TABLE}").count() == 1


def test_control_totals_agree_with_the_built_profile(spark, data_dir):
    from profilekit.plans import jobs
    from profilekit.sources.tables import load_sources

    data = f"{data_dir}/sf0.001"
    totals = jobs.profile_control_totals(spark, data).first()
    profile = P.build_profile(load_sources(spark, data))
    direct = profile.agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("entityId").alias("vehicles"),
        F.sum("calibration_file_encoded").alias("xlsx"),
        F.sum("overallThreshold").alias("threshold"),
    ).first()
    assert totals["profile_rows"] == direct["rows"]
    assert totals["distinct_entities"] == direct["vehicles"]
    assert totals["rows_calibration_xlsx"] == direct["xlsx"]
    assert abs(totals["threshold_sum"] - direct["threshold"]) < 1e-6


def test_profile_accepts_empty_lookup_tables(spark):
    tables = golden_tables(spark)
    for name in ("fuel_calibration_detail", "vehicle_algo_details", "device_details", "users", "sim_details"):
        df = getattr(tables, name)
        tables = tables.with_table(name, df.where(F.lit(False)))
    rows = P.build_profile(tables, CONFIG, RUN).orderBy("entityId").collect()
    assert [r["entityId"] for r in rows] == [1, 2, 3, 4]
    assert {r["overallThreshold"] for r in rows} == {12.0}
    assert {r["calibration_file_encoded"] for r in rows} == {0}
    assert {r["zonalManager_client"] for r in rows} == {None}


def test_profile_options_local_times_and_strict_null_keys(spark):
    extra = [{"uniqueid": None, "updated_at": utc(2024, 1, 1), "created_at": utc(2024, 1, 1), "algo_params": '{"overallThreshold":3}'}]
    tables = golden_tables(spark, extra)
    config = P.ProfileConfig(tanker_devices=("dev_b",), local_timestamps=True, match_null_keys=False)
    rows = {r["entityId"]: r for r in P.build_profile(tables, config, RUN).collect()}
    assert str(rows[1]["updatedAt_entity"]) == "2024-01-01 00:00:00"
    assert str(rows[3]["updatedAt_entity"]) == "1970-01-01 05:30:00"
    assert rows[4]["overallThreshold"] == 12.0


def test_snapshot_is_isolated_from_later_source_changes(spark, scratch):
    tables = golden_tables(spark)
    source = write_tables(tables, f"{scratch}/src")
    snapshot = refresh.stage_entities_snapshot(spark, source, f"{scratch}/staging")
    before = snapshot.count()
    added = tables.entities.limit(1).withColumn("entityId", F.lit(99).cast("long"))
    added.write.mode("append").parquet(f"{source}/entities.parquet")
    assert spark.read.parquet(f"{source}/entities.parquet").count() == before + 1
    assert snapshot.count() == before
    assert len(snapshot.columns) == 49
    assert dict(snapshot.dtypes)["updatedAt"] == "timestamp"


def test_refresh_with_input_checks_stops_before_building(spark, scratch):
    broken = [{"uniqueid": "dev_a", "updated_at": utc(2025, 1, 1), "created_at": utc(2025, 1, 1), "algo_params": "not json"}]
    bad = write_tables(golden_tables(spark, broken), f"{scratch}/bad")  # a broken document made up for the test
    with pytest.raises(refresh.InputCheckError, match="chosen_settings_invalid"):
        refresh.refresh_profile(spark, bad, f"{scratch}/wh", utc(2026, 1, 1), CONFIG, check_inputs=True)
    good = write_tables(golden_tables(spark), f"{scratch}/good")
    rows = refresh.refresh_profile(spark, good, f"{scratch}/wh", utc(2026, 1, 2), CONFIG, check_inputs=True).collect()
    assert len(rows) == 1
