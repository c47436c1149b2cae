"""Operators against brute-force versions, approximate reports against exact ones, plan checks."""

from __future__ import annotations

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from profilekit.operators import enrich, latest_per_key, newest, oldest
from profilekit.plans import approx, jobs
from profilekit.plans import profile as P
from profilekit.sources.tables import load_sources, read_table
from tests.compare import assert_same_rows, spark_result


def test_latest_per_key_equals_window_ranking(spark, data_dir):
    history = read_table(spark, f"{data_dir}/odd", "vehicle_algo_details")
    fast = latest_per_key(history, ["uniqueid"], P.SETTINGS_ORDER)
    order = Window.partitionBy("uniqueid").orderBy(
        F.desc_nulls_last("updated_at"), F.asc_nulls_last("created_at"), F.asc_nulls_last("algo_params")
    )
    brute = history.withColumn("rn", F.row_number().over(order)).where("rn = 1").drop("rn")
    assert_same_rows(spark_result(fast), spark_result(brute.select(*fast.columns)))


def test_window_and_aggregate_plans_choose_the_same_rows(spark, data_dir):
    history = read_table(spark, f"{data_dir}/odd", "vehicle_algo_details")
    by_window = latest_per_key(history, ["uniqueid"], P.SETTINGS_ORDER)
    by_aggregate = latest_per_key(history, ["uniqueid"], P.SETTINGS_ORDER, count_as="n").drop("n")
    assert_same_rows(spark_result(by_window), spark_result(by_aggregate))
    plan = by_window._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_latest_per_key_counts_and_hot_key(spark):
    rows = [("hot", i, i % 7) for i in range(3000)] + [("cold", 1, 1), (None, 5, 2), (None, 6, 1)]
    df = spark.createDataFrame(rows, "k string, v bigint, w bigint").repartition(6)
    got = {r["k"]: (r["v"], r["w"], r["n"]) for r in latest_per_key(df, ["k"], [newest("v"), oldest("w")], "n").collect()}
    assert got == {"hot": (2999, 2999 % 7, 3000), "cold": (1, 1, 1), None: (6, 1, 2)}


def test_enrich_suffixes_clashes_and_matches_null_keys(spark):
    left = spark.createDataFrame([(1, None, "a"), (2, 10, "b")], "id bigint, k bigint, status string")
    right = spark.createDataFrame([(None, "x"), (10, "y"), (10, "z")], "k bigint, status string")
    out = enrich(left, right, "k", "k", how="left", suffix="_r", match_nulls=True)
    assert out.columns == ["id", "k", "status", "status_r"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, None, "a", "x"), (2, 10, "b", "y"), (2, 10, "b", "z")]
    strict = enrich(left, right, "k", "k", how="left", suffix="_r", match_nulls=False)
    assert sorted(tuple(r) for r in strict.collect())[0] == (1, None, "a", None)


def test_left_joins_never_lose_vehicles(spark, data_dir):
    data = f"{data_dir}/odd"
    vehicles = read_table(spark, data, "entities").count()
    for job in (jobs.vehicle_carrier, jobs.vehicle_calibrations, jobs.vehicle_device_model):
        assert job(spark, data).select("entityId").distinct().count() == vehicles


def test_approx_distinct_devices_within_five_percent(spark, data_dir):
    data = f"{data_dir}/sf0.01"
    got = {r["partnerLoginId"]: r for r in approx.approx_distinct_devices_per_partner(spark, data).collect()}
    e = read_table(spark, data, "entities")
    c = read_table(spark, data, "client_details")
    pairs = e.join(c, e["clientLoginId"] == c["loginId"])
    exact = pairs.groupBy("partnerLoginId").agg(
        F.countDistinct("deviceUniqueId_fk").alias("d"), F.count(F.lit(1)).alias("n")
    ).collect()
    assert len(exact) == len(got)
    for row in exact:
        estimate = got[row["partnerLoginId"]]
        assert estimate["vehicles"] == row["n"]
        assert abs(estimate["approx_devices"] - row["d"]) <= 0.05 * row["d"]


def test_approx_quantiles_within_rank_tolerance(spark, data_dir):
    data = f"{data_dir}/sf0.01"
    got = approx.approx_threshold_quantiles(spark, data).first()
    values = sorted(r[0] for r in jobs.vehicle_threshold(spark, data).select("overallThreshold").collect())
    n = len(values)
    assert got["vehicles"] == n
    for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        target = math.ceil(q * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == got[name]]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_profile_plan_is_native_and_pruned(spark, data_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        profile = P.build_profile(load_sources(spark, f"{data_dir}/sf0.001"))
        plan = _plan(profile)
        for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert forbidden not in plan
        assert "PushedFilters: [IsNotNull(partnerLoginId), EqualTo(partnerLoginId,8148)]" in plan
        assert "chassisNumber" not in plan and "polynomialEquation" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_resolve_label_replaces_ids_and_nulls_unknown_ones(spark):
    from profilekit.operators import resolve_label

    clients = spark.createDataFrame([(1, 10), (2, 99), (3, None)], "id bigint, manager bigint")
    users = spark.createDataFrame([(10, "asha")], "uid bigint, name string")
    out = resolve_label(clients, "manager", users, "uid", "name")
    assert out.columns == ["id", "manager"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, "asha"), (2, None), (3, None)]
    kept = resolve_label(clients, "manager", users, "uid", "name", output="manager_name")
    assert kept.columns == ["id", "manager", "manager_name"]


def test_latest_per_key_orders_local_times_newest_first(spark):
    df = spark.createDataFrame([("k", "2024-01-01 00:00:00"), ("k", "2024-06-01 00:00:00"), ("k", None)], "k string, t string")
    df = df.withColumn("t", F.col("t").cast("timestamp_ntz"))
    got = latest_per_key(df, ["k"], [newest("t")]).first()
    assert str(got["t"]) == "2024-06-01 00:00:00"


def test_expensive_expressions_are_evaluated_once(spark, data_dir):
    spark.conf.set("spark.sql.debug.maxToStringFields", "10000")
    try:
        data = f"{data_dir}/sf0.001"
        profile = jobs.build_profile(spark, data)._jdf.queryExecution().optimizedPlan().toString()
        assert profile.count("regexp_replace(") == 3 + 2  # of the maker's name, of the settings document
        assert profile.count("jsonObjectKeys") == 1 and profile.count("get_json_object(") == 1
        unmapped = jobs.maker_unmapped_spellings(spark, data)._jdf.queryExecution().optimizedPlan().toString()
        assert unmapped.count("regexp_replace(") <= 3 * 2
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
