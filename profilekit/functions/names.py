"""Free-text maker names: normalisation, noise-word removal and canonical makers.

All three steps are native column expressions (lower-casing, regular expressions and a CASE
chain), so they stay inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Corporate words that carry no maker identity; removed as whole words.
NOISE_WORDS = (
    "motors", "motor", "ltd", "limited", "pvt", "private", "india",
    "automotive", "vehicles", "vehicle", "group", "co", "company",
    "industries", "corp", "corporation", "inc",
)


@dataclass(frozen=True)
class MakerRule:
    """``label`` applies when the text contains any of ``any_of`` or, if given, all of ``all_of``."""

    label: str
    any_of: tuple[str, ...] = ()
    all_of: tuple[str, ...] = ()

    def condition(self, text: Column) -> Column:
        if self.all_of:
            cond = F.lit(True)
            for part in self.all_of:
                cond = cond & text.contains(part)
            return cond
        cond = F.lit(False)
        for part in self.any_of:
            cond = cond | text.contains(part)
        return cond


# Canonical makers, tested in this order on the noise-free text; substrings, first match wins.
# 'tat' also matches inside other words, and 'm&m' can never match because '&' is a separator:
# both are kept as they are so that results agree with the established mapping.
MAKER_RULES = (
    MakerRule("maruti suzuki", any_of=("maruti", "suzuki")),
    MakerRule("tata motors", any_of=("tata", "tat")),
    MakerRule("mahindra", any_of=("mahindra", "m&m")),
    MakerRule("ashok leyland", all_of=("ashok", "leyland")),
    MakerRule("bharat benz", all_of=("bharat", "benz")),
    MakerRule("hyundai", any_of=("hyundai", "hundai")),
    MakerRule("toyota", any_of=("toyota", "kirloskar")),
    MakerRule("volvo", any_of=("volvo",)),
    MakerRule("honda", any_of=("honda",)),
    MakerRule("isuzu", any_of=("isuzu",)),
    MakerRule("force motors", any_of=("force",)),
    MakerRule("eicher", any_of=("eicher",)),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: Column | str) -> Column:
    """Lower-case, turn every run of characters other than a-z and 0-9 into one space, trim.

    Accented, full-width and other non-ASCII letters count as separators. Blank input gives null.
    """
    text = F.trim(F.regexp_replace(F.lower(_col(c)), r"[^a-z0-9]+", " "))
    return F.nullif(text, F.lit(""))


def remove_words(c: Column | str, words: Iterable[str] = NOISE_WORDS) -> Column:
    """Drop whole words from normalised text, keeping the others in order and with repeats.

    Expects single-space separated [a-z0-9] words (the output of ``normalize_text``). Returns null
    when nothing remains.
    """
    alternation = "|".join(words)
    dropped = F.regexp_replace(_col(c), rf"\b(?:{alternation})\b", "")
    collapsed = F.trim(F.regexp_replace(dropped, " {2,}", " "))
    return F.nullif(collapsed, F.lit(""))


def maker_tokens(c: Column | str, words: Iterable[str] = NOISE_WORDS) -> Column:
    """Normalised maker text with noise words removed; null for null, blank or all-noise input."""
    return remove_words(normalize_text(c), words)


def any_rule_matches(text: Column | str, rules: Sequence[MakerRule] = MAKER_RULES) -> Column:
    """True when some maker rule holds on the noise-free text; null for null text."""
    text = _col(text)
    matched = F.lit(False)
    for rule in rules:
        matched = matched | rule.condition(text)
    return F.when(text.isNotNull(), matched)


def canonical_from_tokens(text: Column | str, rules: Sequence[MakerRule] = MAKER_RULES) -> Column:
    """Canonical maker of noise-free maker text: the first matching rule, else the first word."""
    text = _col(text)
    result = F.substring_index(text, " ", 1)
    for rule in reversed(rules):
        result = F.when(rule.condition(text), F.lit(rule.label)).otherwise(result)
    return F.when(text.isNotNull(), result)


def canonical_maker(
    c: Column | str,
    words: Iterable[str] = NOISE_WORDS,
    rules: Sequence[MakerRule] = MAKER_RULES,
) -> Column:
    """Canonical maker of a free-text maker name, as one expression.

    The rules test the noise-free text many times; ``with_canonical_maker`` computes that text
    once per row in its own projection and is the better choice inside wide projections.
    """
    return canonical_from_tokens(maker_tokens(c, words), rules)


def with_canonical_maker(
    df: DataFrame,
    column: str,
    output: str,
    words: Iterable[str] = NOISE_WORDS,
    rules: Sequence[MakerRule] = MAKER_RULES,
) -> DataFrame:
    """``df`` with ``output`` set to the canonical maker of ``column`` (tokens computed once)."""
    tokens = f"__{output}_tokens"
    with_tokens = df.withColumn(tokens, maker_tokens(F.col(column), words))
    return with_tokens.withColumn(output, canonical_from_tokens(F.col(tokens), rules)).drop(tokens)
