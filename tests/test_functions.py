"""Column functions on hand-made vectors, including odd inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from profilekit.functions import (
    canonical_maker,
    document_problem,
    epoch_to_local,
    epoch_to_timestamp,
    fill_default,
    is_placeholder,
    json_number,
    maker_tokens,
    map_codes,
    member_flag,
    parse_utc,
    scrub_nulls,
    scrub_placeholder,
    suffix_flag,
    to_long_strict,
    with_document_number,
)
from tests.tables import utc

MAKERS = [
    (None, None),
    ("", None),
    ("   ", None),
    ("---", None),
    ("Motors India Pvt. Ltd.", None),
    ("MARUTI SUZUKI INDIA LTD", "maruti suzuki"),
    ("Suzuki Motorcycle", "maruti suzuki"),
    ("TATA MOTORS LTD", "tata motors"),
    ("State Transport", "tata motors"),
    ("Mahindra Estate", "tata motors"),
    ("MAHINDRA & MAHINDRA LIMITED", "mahindra"),
    ("M&M Ltd.", "m"),
    ("Leyland, Ashok", "ashok leyland"),
    ("Ashok Motors", "ashok"),
    ("BharatBenz", "bharat benz"),
    ("Mercedes-Benz", "mercedes"),
    ("Hundai", "hyundai"),
    ("Kirloskar Oil Engines", "toyota"),
    ("Volvo Eicher", "volvo"),
    ("Hero Honda", "honda"),
    ("SML ISUZU LTD", "isuzu"),
    ("Workforce Co", "force motors"),
    ("EICHER MOTORS", "eicher"),
    ("JCB India Limited", "jcb"),
    ("VE Commercial Vehicles Ltd", "ve"),
    ("Škoda Auto", "koda"),
    ("3M India", "3m"),
    ("N/A", "n"),
    ("nUll", None),
    ("None Given", None),
]


def _one(spark, value, expr, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


def test_canonical_makers(spark):
    df = spark.createDataFrame(MAKERS, "v string, expected string")
    got = df.select("v", "expected", scrub_placeholder(canonical_maker(F.col("v"))).alias("r")).collect()
    for row in got:
        assert row["r"] == row["expected"], row


def test_maker_tokens_keep_order_and_repeats(spark):
    cases = [("Leyland, Ashok", "leyland ashok"), ("Motors India Pvt. Ltd.", None), ("Škoda Auto", "koda auto"),
             ("Tata  Tata   Motors", "tata tata"), ("ＴＡＴＡ co", None), ("Co-Op Group", "op"), (None, None)]
    for value, expected in cases:
        assert _one(spark, value, maker_tokens) == expected, value


@pytest.mark.parametrize(
    "value,expected",
    [("null", True), (" NaN ", True), ("\tNone\n", True), ("", True), (" ", True), ("　NULL ", True),
     ("nUll", False), ("Nan", False), ("N/A", False), (" keep ", False), ("-", False)],
)
def test_placeholders(spark, value, expected):
    assert _one(spark, value, is_placeholder) is expected
    assert _one(spark, value, scrub_placeholder) == (None if expected else value)


def test_scrub_is_idempotent_and_keeps_padding(spark):
    df = spark.createDataFrame(
        [(" keep ", float("nan"), 1), ("NULL", 1.5, None), (None, float("inf"), 2)], "s string, d double, i bigint"
    )
    once = scrub_nulls(df)
    twice = scrub_nulls(once)
    assert once.collect() == twice.collect()
    assert [tuple(r) for r in once.collect()] == [(" keep ", None, 1), (None, 1.5, None), (None, float("inf"), 2)]


def test_epochs(spark):
    rows = spark.createDataFrame([(0,), (1704047400,), (-1,), (1700000000000,), (None,), (9223372036,)], "v bigint")
    got = rows.select(epoch_to_timestamp(F.col("v")).alias("t"), epoch_to_local(F.col("v")).alias("l")).collect()
    assert got[0]["t"] == utc(1970, 1, 1).replace(tzinfo=None)
    assert got[1]["t"] == utc(2023, 12, 31, 18, 30).replace(tzinfo=None)
    assert str(got[1]["l"]) == "2024-01-01 00:00:00"
    assert str(got[0]["l"]) == "1970-01-01 05:30:00"
    assert [r["t"] for r in got[2:5]] == [None, None, None]
    assert got[5]["t"] is not None


def test_thresholds(spark):
    assert _one(spark, '{"overallThreshold":"7.5"}', json_number) == 7.5
    assert _one(spark, '{"overallThreshold": 8}', json_number) == 8.0
    for doc in ['{"overallThreshold":null}', "{}", None]:
        assert _one(spark, doc, json_number) is None
    nan = _one(spark, '{"overallThreshold":"NaN"}', json_number)
    assert nan != nan
    assert _one(spark, nan, lambda c: fill_default(c), "v double") == 12.0
    assert _one(spark, None, lambda c: fill_default(c), "v double") == 12.0
    assert _one(spark, 0.0, lambda c: fill_default(c), "v double") == 0.0


# Deliberately broken settings documents, made up for the test.
@pytest.mark.parametrize(
    "doc,problem",
    [
        ('{"overallThreshold": 4, "overallThreshold": 6}', "repeated_key"),
        ("not json", "malformed"),
        ('{"overallThreshold": 9', "malformed"),
        ("[1]", "malformed"),
        ('{"a":1} x', "malformed"),
        (None, "malformed"),
        ('{"overallThreshold":"abc"}', "bad_threshold"),
        ('{"overallThreshold":true}', "bad_threshold"),
        ('{"overallThreshold":{"x":1}}', "bad_threshold"),
        ('{"overallThreshold":"null"}', "bad_threshold"),
        ('{"overallThreshold":" 1e3 "}', None),
        ('{"overallThreshold":"-Infinity"}', None),
        ('{"overallThreshold":"inf"}', "bad_threshold"),
        ('{"overallThreshold":" nan "}', None),
        ('{"overallThreshold":null}', None),
        ("{}", None),
    ],
)
def test_document_problems(spark, doc, problem):
    assert _one(spark, doc, document_problem) == problem


def test_strict_reading_fails_on_invalid_document(spark):
    df = spark.createDataFrame([("{bad",)], "d string")  # a broken document made up for the test
    with pytest.raises(Exception, match="invalid settings document"):
        with_document_number(df, "d", "t").collect()


def test_codes_flags_and_integers(spark):
    labels = spark.createDataFrame([(1,), (0,), (4,), (2,), (None,)], "v bigint").select(map_codes(F.col("v"))).collect()
    assert [r[0] for r in labels] == ["Activated", "Deactivated", "UAT", None, None]
    flags = spark.createDataFrame([("a.xlsx",), ("a.XLSX",), ("a.xls",), ("a.xlsx ",), (None,)], "v string")
    assert [r[0] for r in flags.select(suffix_flag(F.col("v"))).collect()] == [1, 0, 0, 0, 0]
    assert _one(spark, None, lambda c: member_flag(c, ["dev_b"])) is False
    assert _one(spark, "dev_b", lambda c: member_flag(c, ["dev_b"])) is True
    ints = spark.createDataFrame([(2020.0,), (float("nan"),), (None,)], "v double").select(to_long_strict(F.col("v"))).collect()
    assert [r[0] for r in ints] == [2020, None, None]
    with pytest.raises(Exception, match="fractional"):
        spark.createDataFrame([(1.5,)], "v double").select(to_long_strict(F.col("v"))).collect()


def test_parse_utc(spark):
    rows = spark.createDataFrame([("2024-01-01T00:00:00",), ("2024-01-01T05:30:00+05:30",), ("junk",)], "v string")
    got = [r[0] for r in rows.select(parse_utc(F.col("v"))).collect()]
    assert got[0] == got[1] == utc(2024, 1, 1).replace(tzinfo=None)
    assert got[2] is None


@pytest.mark.parametrize(
    ("doc", "problem", "value"),
    [
        ('{"overallThreshold":5}\n', None, 5.0),
        ('\t\n{"overallThreshold":5}', None, 5.0),
        ('{"overallThreshold":1e400}', None, float("inf")),
        ('{"a":{"x":1,"x":2},"t":"it\'s \\" fine","overallThreshold":5}', None, 5.0),
        ('{"overallThreshold":5}{"overallThreshold":9}', "malformed", None),
        ('{"overallThreshold":5} junk }', "malformed", None),
        ("{'overallThreshold':5}", "malformed", None),
        ('{"a":"\t","overallThreshold":5}', "malformed", None),
        ("[]", "malformed", None),
        ("", "malformed", None),
    ],
)
def test_a_document_is_exactly_one_json_object(spark, doc, problem, value):
    assert _one(spark, doc, document_problem) == problem
    if problem is None:
        assert _one(spark, doc, json_number) == value


@pytest.mark.parametrize(
    ("text", "hour"),
    [("12:00:00+05", 7), ("12:00:00+05:00", 7), ("12:00:00+0500", 7), ("12:00:00Z", 12), ("12:00:00 Asia/Karachi", 7), ("12:00:00", 12), ("12:00:00.5 UTC", 12)],
)
def test_text_instants_with_every_kind_of_zone(spark, text, hour):
    from profilekit.functions.times import parse_utc

    seconds = spark.range(1).select(F.unix_seconds(parse_utc(F.lit(f"2024-01-01 {text}")))).first()[0]
    assert seconds == 1704067200 + hour * 3600
