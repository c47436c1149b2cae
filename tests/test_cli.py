"""The command line runs the refresh and single jobs."""

from __future__ import annotations

from profilekit.__main__ import JOBS, main
from tests.tables import golden_tables, write_tables


def test_cli_lists_every_job(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "refresh_profile" in listed and "vehicle_threshold" in listed and len(listed) == len(JOBS)


def test_cli_refresh_and_run(spark, scratch):
    source = write_tables(golden_tables(spark), f"{scratch}/src")
    assert main(["refresh", "--source", source, "--target", f"{scratch}/wh"]) == 0
    assert spark.read.parquet(f"{scratch}/wh/vehicle_profile").count() == 5
    assert main(["run", "orphan_vehicles", "--source", source, "--output", f"{scratch}/orphans"]) == 0
    assert sorted(r["entityId"] for r in spark.read.parquet(f"{scratch}/orphans").collect()) == [5, 6]
