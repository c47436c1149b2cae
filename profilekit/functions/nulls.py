"""Missing-value cleaning: placeholder strings and NaN become SQL NULL."""

from __future__ import annotations

import sys
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

# Strings that stand for a missing value once surrounding whitespace is removed; matching is
# case-sensitive, so 'nUll', 'Nan' and 'N/A' are real values. The empty string is included.
PLACEHOLDERS = ("null", "NULL", "Null", "nan", "NaN", "NAN", "none", "None", "NONE", "")

# Every character Python's str.isspace() accepts (tab, newline, no-break space, the Unicode
# space separators ...): the set str.strip() removes.
UNICODE_WHITESPACE = "".join(ch for ch in map(chr, range(sys.maxunicode + 1)) if ch.isspace())


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (not only ASCII spaces)."""
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(UNICODE_WHITESPACE))


def is_placeholder(c: Column | str, tokens: Iterable[str] = PLACEHOLDERS) -> Column:
    """True where a string is blank or, after stripping, exactly one of ``tokens``; null for null."""
    return strip_whitespace(c).isin(list(tokens))


def scrub_placeholder(c: Column | str, tokens: Iterable[str] = PLACEHOLDERS) -> Column:
    """The string unchanged (padding kept), or null when it is a placeholder."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~is_placeholder(col, tokens), col)


def nan_to_null(c: Column | str) -> Column:
    """A floating-point value unchanged, or null when it is NaN. Infinities and zero are kept."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def scrub_nulls(df: DataFrame, tokens: Iterable[str] = PLACEHOLDERS, columns: Iterable[str] | None = None) -> DataFrame:
    """Null every placeholder string and every NaN, in one projection over all (or the given) columns.

    Other columns pass through unchanged, names and order kept. Applying it twice equals once.
    """
    tokens = list(tokens)
    chosen = set(df.columns if columns is None else columns)
    cols = []
    for field in df.schema.fields:
        ref = F.col(f"`{field.name}`")
        if field.name in chosen and isinstance(field.dataType, StringType):
            ref = scrub_placeholder(ref, tokens)
        elif field.name in chosen and isinstance(field.dataType, (DoubleType, FloatType)):
            ref = nan_to_null(ref)
        cols.append(ref.alias(field.name))
    return df.select(*cols)
