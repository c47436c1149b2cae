"""Generated inputs: the column functions agree with plain-Python versions of the same rules."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from profilekit.functions import NOISE_WORDS, PLACEHOLDERS, canonical_maker, maker_tokens, scrub_placeholder

# Letters, digits, punctuation and whitespace (tab, no-break space, ideographic space), plus
# accented and full-width letters that must act as separators, and pieces of maker names.
ALPHABET = list("abcAZmtkx09 &.-,/\t") + [" ", "　", "é", "Š", "Ａ"]
WORDS = ["tata", "Motors", "ltd", "M&M", "suzuki", "co", "india", "eicher", "null", "None", "Force", "tat"]
TEXT = st.lists(st.one_of(st.sampled_from(WORDS), st.text(ALPHABET, max_size=6)), max_size=6).map(" ".join)

RULES = [
    ("maruti suzuki", lambda s: "maruti" in s or "suzuki" in s),
    ("tata motors", lambda s: "tata" in s or "tat" in s),
    ("mahindra", lambda s: "mahindra" in s or "m&m" in s),
    ("ashok leyland", lambda s: "ashok" in s and "leyland" in s),
    ("bharat benz", lambda s: "bharat" in s and "benz" in s),
    ("hyundai", lambda s: "hyundai" in s or "hundai" in s),
    ("toyota", lambda s: "toyota" in s or "kirloskar" in s),
    ("volvo", lambda s: "volvo" in s),
    ("honda", lambda s: "honda" in s),
    ("isuzu", lambda s: "isuzu" in s),
    ("force motors", lambda s: "force" in s),
    ("eicher", lambda s: "eicher" in s),
]


def python_tokens(text):
    if text is None:
        return None
    words = [w for w in re.sub(r"[^a-z0-9]+", " ", text.lower()).split() if w not in NOISE_WORDS]
    return " ".join(words) or None


def python_maker(text):
    s = python_tokens(text)
    if s is None:
        return None
    maker = next((label for label, test in RULES if test(s)), s.split(" ")[0])
    return None if maker.strip() in PLACEHOLDERS else maker


def python_scrub(text):
    return None if text is None or text.strip() in PLACEHOLDERS else text


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=40))
def test_maker_functions_match_python_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(
        maker_tokens(F.col("v")).alias("t"),
        scrub_placeholder(canonical_maker(F.col("v"))).alias("m"),
        scrub_placeholder(F.col("v")).alias("s"),
    ).collect()
    for value, row in zip(values, got):
        assert row["t"] == python_tokens(value), value
        assert row["m"] == python_maker(value), value
        assert row["s"] == python_scrub(value), value
