"""Fleet reports on small made-up rows, against plain computations."""

from __future__ import annotations

import json
import random
from datetime import timedelta

import duckdb
import pytest

from profilekit.functions.documents import is_one_object, top_level_keys
from profilekit.operators.timeline import with_neighbours
from profilekit.plans import columns
from profilekit.plans.makers import maker_near_spellings, near_names
from profilekit.plans.refresh import refresh_tables
from profilekit.sources import read_table
from profilekit.sources.schemas import SOURCE_TABLES
from profilekit.sources.tables import  load_sources
from profilekit.streaming.sessions import edit_sessions, run_edit_stream
from tests.tables import table, utc


def test_documents_agree_with_a_strict_parser(spark):
    rng = random.Random(1)
    bases = ['{"overallThreshold":5}', '{"a": [1, {"b": "x]"}], "c": null}', "{}", '{"a":"\\" ,0]"}', ' {"overallThreshold" : "NaN"} \n']

    def strict(text):
        def refuse(name):
            raise ValueError(name)

        try:
            return isinstance(json.loads(text, parse_constant=refuse), dict)
        except ValueError:
            return False

    documents = set(bases) | {"{}]", "{}],[", "{}] text", "{},{}", '{"a":1}],0]'}
    while len(documents) < 6000:
        text = rng.choice(bases)
        for _ in range(rng.randint(1, 2)):
            at = rng.randint(0, len(text))
            text = text[:at] + rng.choice(["", "]", "[", "}", "{", ",", ":", '"', "0", " ", "x", "],", "\\", "'", "{}"]) + text[at + rng.randint(0, 1) :]
        documents.add(text)
    rows = spark.createDataFrame([(d,) for d in documents], "doc string").select("doc", is_one_object("doc", top_level_keys("doc")).alias("ok"))
    assert [(r.doc, r.ok) for r in rows.collect() if r.ok != strict(r.doc)] == []


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_names_as_by_brute_force(spark):
    rng = random.Random(2)
    names = {"a", "b", "ab", "abc", "cba"}
    for size in (3, 6, 12, 22, 24, 25, 26, 27, 28, 31, 60):
        for _ in range(6):
            name = "".join(rng.choices("ab c", k=size))
            names.add(name)
            for _ in range(3):
                at, edit = rng.randint(0, len(name)), rng.choice(["", "x", "xy"])
                names.add(name[:at] + edit + name[at + rng.randint(0, 2) :])
    names = sorted(names - {""})
    expected = {(a, b, d) for i, a in enumerate(names) for b in names[i + 1 :] if abs(len(a) - len(b)) < 3 and (d := _edits(a, b)) <= 2}
    got = [tuple(r) for r in near_names(spark.createDataFrame([(n,) for n in names], "name string")).collect()]
    assert set(got) == expected and len(got) == len(expected)


def test_maker_rules_run_once_for_each_spelling(spark, scratch):
    makers = ["TATA", "Tata Motors", "tatra", None, "none", "Volvo", "Volvoo"]
    table(spark, "entities", [{"entityId": k, "makerDescription": m} for k, m in enumerate(makers)]).write.parquet(f"{scratch}/entities.parquet")
    found = maker_near_spellings(spark, scratch)
    assert {tuple(r) for r in found.collect()} == {("tata", "tatra", 1, 2, 1, True), ("volvo", "volvoo", 1, 1, 1, True)}
    # Conditions on single vehicles would name the table's column.
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert not [line for line in plan if "Filter" in line and "makerDescription" in line]


def test_column_dependencies_as_by_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(60):
        a, b = rng.randint(0, 5), rng.choice([None, "", "x", "=", "None"])
        rows.append((a, a // 2, a * 10.0, b, str(b), rng.choice([0.0, -0.0]), None, rng.random(), float("nan") if a else None, a % 2 == 0))
    names = list("abcdefghij")
    got = {tuple(r) for r in columns.column_dependencies(spark.createDataFrame(rows, "a long, b long, c double, d string, e string, f double, g string, h double, i double, j boolean")).collect()}
    expected = set()
    for i, x in enumerate(names):
        for j, y in enumerate(names):
            groups: dict = {}
            for row in rows:
                groups.setdefault(repr(row[i] + 0.0 if isinstance(row[i], float) else row[i]), []).append(repr(row[j] + 0.0 if isinstance(row[j], float) else row[j]))
            if i != j and all(len(set(g)) == 1 for g in groups.values()):
                expected.add((x, y, sum(len(g) > 1 for g in groups.values())))
    assert got == expected


def test_drift_of_swapped_and_empty_tables(spark):
    one, two = (spark.createDataFrame(rows, "x string, y double") for rows in ([("a", 1.0), ("a", None), (None, 2.0)], [("b", 3.0), ("c", 4.0)]))
    forth, back = ({r.column_name: r for r in columns.column_drift(*pair).collect()} for pair in ((one, two), (two, one)))
    assert forth["x"][1:] == (1, 0, 2, 1, pytest.approx(1))
    assert back["x"][1:] == (0, 1, 1, 2, pytest.approx(1))
    assert {r.drift for r in columns.column_drift(one, one).collect()} == {0.0}
    assert {tuple(r)[1:] for r in columns.column_drift(one.limit(0), two.limit(0)).collect()} == {(0, 0, 0, 0, None)}


def test_join_key_overlap_is_near_the_exact_counts(spark, data_dir):
    tables = dict(load_sources(spark, f"{data_dir}/sf0.01").items())
    tables["client_details"] = tables["client_details"].where("partnerLoginId = 8148")
    got = {r.join_name: tuple(r)[1:] for r in columns.join_key_overlap(spark, f"{data_dir}/sf0.01").collect()}
    assert len(got) == 9
    for name, left, left_key, right, right_key in columns.JOIN_KEYS:
        a, b = ({r[0] for r in tables[t].select(k).distinct().collect()} - {None} for t, k in ((left, left_key), (right, right_key)))
        for estimate, exact in zip(got[name], (len(a), len(b), len(a & b)), strict=True):
            assert abs(estimate - exact) <= 0.05 * len(a | b), name


def test_neighbours_as_by_plain_search(spark):
    rng = random.Random(4)
    time = lambda: utc(2024, 1, 1) + timedelta(hours=rng.randint(0, 200))
    marks = {(rng.choice(["a", "b", None]), time()) for _ in range(60)}
    events = [(i, rng.choice(["a", "b", None, "c"]), time()) for i in range(200)]
    frame = spark.createDataFrame(events, "id long, k string, t timestamp")
    marked = spark.createDataFrame([(k, t, t.isoformat()) for k, t in marks], "key string, since timestamp, note string")
    got = {r.id: (r.before and r.before.note, r.after and r.after.isoformat()) for r in with_neighbours(frame, "k", "t", marked, "key", "since").collect()}
    for i, k, t in events:
        before, after = [m for key, m in marks if key == k and m <= t], [m for key, m in marks if key == k and m > t]
        assert got[i] == (max(before).isoformat() if before else None, min(after).replace(tzinfo=None).isoformat() if after else None)


def test_a_late_edit_joins_two_sittings(spark, scratch):
    at = lambda minute: utc(2024, 1, 1, 23, 40) + timedelta(minutes=minute)
    row = lambda minute, doc, device="d": {"uniqueid": device, "updated_at": at(minute), "algo_params": doc}
    first = [row(0, "a"), row(0, "a"), row(60, "b"), row(60, None), row(200, "a"), row(0, "a", None), {"uniqueid": "d", "algo_params": "undated"}]
    sessions = lambda: {(r.uniqueid, r.started_at, r.edits, r.versions) for r in edit_sessions(spark.read.parquet(f"{scratch}/state/edits").drop("batch")).collect()}
    plain = lambda minute: at(minute).replace(tzinfo=None)
    table(spark, "vehicle_algo_details", first).coalesce(1).write.parquet(f"{scratch}/in/one")
    run_edit_stream(spark, f"{scratch}/in/*", f"{scratch}/state")
    assert sessions() == {("d", plain(0), 1, 1), ("d", plain(60), 2, 1), ("d", plain(200), 1, 1), (None, plain(0), 1, 1)}
    table(spark, "vehicle_algo_details", [row(30, "c"), row(0, "a")]).coalesce(1).write.parquet(f"{scratch}/in/two")
    for _ in range(2):
        run_edit_stream(spark, f"{scratch}/in/*", f"{scratch}/state")
    assert sessions() == {("d", plain(0), 4, 3), ("d", plain(200), 1, 1), (None, plain(0), 1, 1)}


class _Databases:
    """Stands in for ``spark.read`` on two databases, whose tables are files; it evaluates queries itself."""

    def __init__(self, spark, folder):
        self.spark, self.folder, self.queries, self.asked = spark, folder, [], {}

    def format(self, name):
        self.asked = {}
        return self

    def option(self, key, value):
        self.asked[key] = value
        return self

    def load(self):
        if "dbtable" in self.asked:
            return read_table(self.spark, self.folder, self.asked["dbtable"])
        self.queries.append((self.asked["url"], self.asked["query"]))
        con = duckdb.connect()
        for name in SOURCE_TABLES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{self.folder}/{name}.parquet')")
        return self.spark.createDataFrame(con.execute(self.asked["query"]).df())
