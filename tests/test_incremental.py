"""Incremental upkeep of the profile, changes between profiles, and reports on hand-written rows."""

from __future__ import annotations

import os

import pytest

from profilekit.plans import jobs, refresh
from tests.tables import golden_tables, table, utc, write_tables

EARLY, LATE = utc(2026, 1, 1), utc(2026, 12, 1)


def _epoch(at):
    return int(at.timestamp())


def test_refresh_takes_tables_and_a_writer(spark, scratch):
    seen = []
    rows = refresh.refresh_tables(golden_tables(spark), lambda df: seen.append(df.count()) or seen[0], f"{scratch}/log", EARLY)
    assert seen == [5] and rows.count() == 1


def test_mark_as_text(spark):
    for text in ("2024-01-01 12:00:00+05", "2024-01-01 12:00:00+05:00", "2024-01-01T07:00:00Z", "2024-01-01 07:00:00"):
        assert refresh.parse_mark(spark, text) == utc(2024, 1, 1, 7)
    assert refresh.parse_mark(spark, "2024-01-01 12:30:00 Asia/Kolkata") == utc(2024, 1, 1, 7)


def test_threshold_periods(spark, scratch):
    def row(device, at, value, created=EARLY):
        return {"uniqueid": device, "updated_at": at, "created_at": created, "algo_params": value}

    history = [
        row("a", utc(2024, 1, 1), '{"overallThreshold":5}'), row("a", utc(2024, 1, 1, 9), '{"overallThreshold":5}'),
        row("a", utc(2024, 1, 3), '{"overallThreshold":7}'), row("a", utc(2024, 1, 3), '{"overallThreshold":9}', LATE),
        row("a", utc(2024, 1, 3, 1), "{}"), row("a", utc(2024, 1, 4), '{"overallThreshold":12}'), row("a", None, '{"overallThreshold":1}'),
        row("a", utc(2024, 1, 5), "broken, made up for the test"), row(None, utc(2024, 1, 1), '{"overallThreshold":0}'),
    ]
    source = write_tables(golden_tables(spark).with_table("vehicle_algo_details", table(spark, "vehicle_algo_details", history + history[:2])), scratch)
    periods = {(r[0], r[1].isoformat()[:13], r[2] and r[2].isoformat()[:13], r[3]) for r in jobs.device_threshold_history(spark, source).collect()}
    assert periods == {
        ("a", "2024-01-01T00", "2024-01-03T00", 5.0), ("a", "2024-01-03T00", "2024-01-03T01", 7.0),
        ("a", "2024-01-03T01", None, 12.0), (None, "2024-01-01T00", None, 0.0),
    }


def test_reports_on_known_rows(spark, scratch):
    """Expected rows written by hand for the small fleet."""
    tables = golden_tables(spark)
    clients = [
        {"id": 1, "loginId": 100, "partnerLoginId": 8148, "keyAccountManager": 2, "totalPotentialVehicles": 10, "updatedAt": 5},
        {"id": 2, "loginId": 100, "partnerLoginId": 8148, "keyAccountManager": 3, "totalPotentialVehicles": 20, "updatedAt": 9},
        {"id": 3, "loginId": 200, "partnerLoginId": 8148, "keyAccountManager": 77, "updatedAt": -1},
        {"id": 4, "loginId": 300, "partnerLoginId": 9999, "zonalManager": 50},
    ]
    devices = [{"id": 1, "uniqueDeviceId": "dev_a", "updatedAt": 4}, {"id": 2, "uniqueDeviceId": "dev_a", "updatedAt": 8}, {"id": 3}]
    tables = tables.with_table("client_details", table(spark, "client_details", clients))
    source = write_tables(tables.with_table("device_details", table(spark, "device_details", devices)), scratch)

    def rows(job):
        return {tuple(r) for r in job(spark, source).collect()}

    assert rows(jobs.orphan_vehicles) == {(5, 300, "other_partner"), (6, 400, "no_client")}
    assert rows(jobs.latest_client_per_login) == {(100, 2, None, 8148, 9, 2), (200, 3, None, 8148, -1, 1), (300, 4, None, 9999, None, 1)}
    assert rows(jobs.latest_device_registration) == {("dev_a", 2, None, None, 2), (None, 3, None, None, 1)}
    assert rows(jobs.client_unknown_managers) == {(3, 200, "key_account", 77)}
    assert rows(jobs.account_manager_coverage) == {(3, None, 1, 2, 1, 20), (77, None, 1, 2, 0, None)}
    times = {(r.entityId, r.clientId): str(r.updatedAt_entity) for r in jobs.vehicle_local_times(spark, source).collect()}
    assert times == {
        (1, 1): "2024-01-01 00:00:00", (1, 2): "2024-01-01 00:00:00", (2, 1): "2024-01-01 05:30:00", (2, 2): "2024-01-01 05:30:00",
        (3, 3): "1970-01-01 05:30:00", (4, 3): "2024-01-01 00:00:00", (5, None): "2025-01-01 05:30:00", (6, None): "2024-01-01 00:00:00",
    }
