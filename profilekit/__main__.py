"""Command line: ``python -m profilekit <command>`` (or the same module under spark-submit).

    refresh  --source DIR [--second-source DIR] [--target DIR] [--check-inputs]
        Snapshot the sources, build the vehicle profile, replace ``<target>/vehicle_profile`` and
        append the sync checkpoint; prints the appended checkpoint row.
    refresh-from-databases --url URL --second-url URL [--properties FILE] [--second-properties FILE] [--target DIR] [--check-inputs]
        The same from two databases. The files hold connection properties (user, password, driver) as JSON.
    run NAME --source DIR --output DIR
        Run one named job and write its result to ``--output`` as Parquet.
    list
        Print the names of the jobs ``run`` accepts.

``--local`` starts a local session; otherwise the session comes from spark-submit's settings.
"""

from __future__ import annotations

import argparse
import json
import logging
import sys
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession

from profilekit.plans import approx, calibration, columns, customers, fleet, history, incremental, jobs, makers, quality, refresh
from profilekit.plans.profile import CHECKPOINT_TABLE, PROFILE_TABLE
from profilekit.plans.publish import full_refresh
from profilekit.session import local_session, work_dir
from profilekit.sources.tables import load_database_sources
from profilekit.streaming import alerts, sessions
from profilekit.streaming import settings as streaming

JOBS = {
    name: getattr(module, name)
    for module in (jobs, quality, refresh, approx, incremental, calibration, columns, customers, fleet, history, makers, alerts, sessions, streaming)
    for name in dir(module)
    if not name.startswith("_")
    and callable(getattr(module, name))
    and getattr(getattr(module, name), "__module__", "") == module.__name__
    and getattr(getattr(module, name), "__code__", None) is not None
    and getattr(module, name).__code__.co_varnames[:2] == ("spark", "source_dir")
}


def _properties(path: str) -> dict[str, str]:
    return json.loads(Path(path).read_text())


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="profilekit")
    parser.add_argument("--local", action="store_true", help="run on a local session")
    commands = parser.add_subparsers(dest="command", required=True)
    cmd = commands.add_parser("refresh")
    cmd.add_argument("--source", required=True)
    cmd.add_argument("--second-source")
    cmd.add_argument("--target")
    cmd.add_argument("--check-inputs", action="store_true", help="stop before building if a blocking input check fails")
    cmd = commands.add_parser("refresh-from-databases")
    cmd.add_argument("--url", required=True)
    cmd.add_argument("--second-url", required=True)
    cmd.add_argument("--properties", type=_properties)
    cmd.add_argument("--second-properties", type=_properties)
    cmd.add_argument("--target")
    cmd.add_argument("--check-inputs", action="store_true")
    cmd = commands.add_parser("run")
    cmd.add_argument("name", choices=sorted(JOBS))
    cmd.add_argument("--source", required=True)
    cmd.add_argument("--output", required=True)
    commands.add_parser("list")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = local_session() if args.local else SparkSession.builder.appName("profilekit").getOrCreate()
    if args.command == "refresh":
        row = refresh.refresh_profile(
            spark,
            args.source,
            target_root=args.target,
            second_source_dir=args.second_source,
            check_inputs=args.check_inputs,
        ).collect()
        print(row)
    elif args.command == "refresh-from-databases":
        root = (args.target or f"{work_dir(spark)}/warehouse").rstrip("/")
        tables = load_database_sources(spark, args.url, args.second_url, args.properties, args.second_properties)
        publish = partial(full_refresh, target=f"{root}/{PROFILE_TABLE}")
        print(refresh.refresh_tables(tables, publish, f"{root}/{CHECKPOINT_TABLE}", check_inputs=args.check_inputs).collect())
    else:
        JOBS[args.name](spark, args.source).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
