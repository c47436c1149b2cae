"""Threshold alerts on a stream of made-up settings."""

from __future__ import annotations

import random

from profilekit.streaming.alerts import run_alert_stream, threshold_steps
from tests.tables import table, utc


def test_each_change_raises_one_alert(spark, scratch):
    row = lambda device, day, value, created=None: {"uniqueid": device, "updated_at": day and utc(2024, 1, day), "created_at": created, "algo_params": value}
    arrivals = [
        [row("a", 3, '{"overallThreshold":7}'), row("a", 1, '{"overallThreshold":5}'), row("a", 2, "broken"), row("a", None, "{}"), row(None, 1, '{"overallThreshold":1}'), row("", 1, "{}")],
        [row("a", 2, '{"overallThreshold":50}'), row("a", 4, '{"overallThreshold":"7"}'), row("a", 5, "{}", utc(2024, 1, 1)), row("a", 5, '{"overallThreshold":9}', utc(2024, 1, 2)), row(None, 2, '{"overallThreshold":2}')],
    ]
    alerts = lambda: sorted((str(r.uniqueid), r.changed_at.day, r.previous, r.threshold) for r in spark.read.parquet(f"{scratch}/state/alerts").collect())
    expected = [[("a", 3, 5.0, 7.0)], [("None", 2, 1.0, 2.0), ("a", 3, 5.0, 7.0), ("a", 5, 7.0, 12.0)]]
    for k, rows in enumerate(arrivals):
        table(spark, "vehicle_algo_details", rows).coalesce(1).write.parquet(f"{scratch}/in/{k}")
        for _ in range(2):  # a run without new rows raises nothing
            run_alert_stream(spark, f"{scratch}/in/*", f"{scratch}/state")
        assert alerts() == expected[k]


def test_states_last_through_snapshots(spark, scratch):
    rng = random.Random(4)
    state, expected = {}, []
    for k in range(5):
        rows = [(rng.choice([None, "", "a", "b"]), rng.randint(1, 5) + 4 * k, rng.randint(1, 3)) for _ in range(8)]
        settings = [{"uniqueid": d, "updated_at": utc(2024, 1, day), "algo_params": f'{{"overallThreshold":{value}}}'} for d, day, value in rows]
        table(spark, "vehicle_algo_details", settings).coalesce(1).write.parquet(f"{scratch}/in/{k}")
        run_alert_stream(spark, f"{scratch}/in/*", f"{scratch}/state", compact_every=2)
        for device, day, value in sorted(rows, key=lambda r: r[1:]):
            at, previous = state.get(device, (0, None))
            if day > at:
                expected += [(str(device), day, previous, value)] if previous not in (None, value) else []
                state[device] = day, value
    alerts = spark.read.parquet(f"{scratch}/state/alerts").collect()
    assert sorted((str(r.uniqueid), r.changed_at.day, r.previous, r.threshold) for r in alerts) == sorted(expected)


def test_all_devices_share_one_sort(spark):
    new = spark.createDataFrame([("a", 1, None, 5.0), ("b", 2, 1, 7.0)], "uniqueid string, at long, created long, threshold double")
    known = new.drop("created")
    plan = threshold_steps(new, known)._jdf.queryExecution().sparkPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan
    plan = threshold_steps(new, known)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("Sort [") == 1
