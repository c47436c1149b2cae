"""Settings documents: validation and reading one numeric key from a JSON object.

Streaming JSON reads, all native: ``json_object_keys`` lists the top-level keys (null for text that is
not a JSON object), which finds malformed documents and repeated keys; the lengths of arrays that the
document is put into find text after it;
``get_json_object`` returns the key's value as text (numbers as written, strings unquoted, JSON
null as SQL null), which is validated and converted. In wide projections both are computed once
per row in their own projection (``with_document_number``/``with_document_problem``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

THRESHOLD_KEY = "overallThreshold"

# Reasons a document cannot yield a threshold.
MALFORMED = "malformed"
REPEATED_KEY = "repeated_key"
BAD_THRESHOLD = "bad_threshold"

# A threshold must read wholly as a decimal number (plain or exponent notation, surrounding spaces
# allowed) or as NaN or Infinity, case ignored. JSON numbers always do.
NUMERIC_TEXT = r"(?i)^\s*([+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|[+-]?infinity)\s*$"


# A JSON string: in double quotes, without raw control characters or unknown escapes.
JSON_STRING = r'"[^"\\\x00-\x1f]*+(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*+)*+"'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def top_level_keys(doc: Column | str) -> Column:
    """Top-level keys of a JSON object in document order, repeats kept; null if not an object."""
    return F.json_object_keys(_col(doc))


def value_text(doc: Column | str, key: str = THRESHOLD_KEY) -> Column:
    """The value of top-level ``key`` as text; null when missing, JSON null or unreadable."""
    # A number beyond the range of a double is given as "Infinity", quotes included.
    return F.regexp_replace(F.get_json_object(_col(doc), f"$.{key}"), r'^"(-?Infinity)"$', "$1")


def is_one_object(doc: Column | str, keys: Column | str) -> Column:
    """Whether the text is one JSON object, from its ``keys``; white space around it is allowed.

    Spark's JSON functions ignore what follows a value and accept single quotes and raw control
    characters, so the strings are taken out and the rest must hold no quote. A document that closes the
    array itself cannot be the only element of one array and the first of two in another.
    """
    doc = _col(doc)
    elements = lambda rest: F.json_array_length(F.concat(F.lit("["), doc, F.lit(rest)))
    alone = (elements("]") == 1) & (elements(",0]") == 2)
    strict = ~F.regexp_replace(doc, JSON_STRING, "").rlike("[\"']")
    return F.coalesce(_col(keys).isNotNull() & alone & strict, F.lit(False))


def problem_of(doc: Column | str, keys: Column | str, text: Column | str) -> Column:
    """Why a document cannot yield a number, from its ``keys`` and its value ``text``; or null.

    'malformed': null, not JSON, or not one JSON object; 'repeated_key': a top-level key occurs
    twice; 'bad_threshold': the key holds something other than a number or a string that reads as
    one (booleans, objects, arrays, other text). A missing key and JSON null are valid.
    """
    doc, keys, text = _col(doc), _col(keys), _col(text)
    return (
        F.when(~is_one_object(doc, keys), F.lit(MALFORMED))
        .when(F.size(keys) != F.size(F.array_distinct(keys)), F.lit(REPEATED_KEY))
        .when(text.isNotNull() & ~text.rlike(NUMERIC_TEXT), F.lit(BAD_THRESHOLD))
    )


def number_from_text(text: Column | str) -> Column:
    """A value's text as a double ('NaN' gives NaN); null when missing or not numeric."""
    text = _col(text)
    return F.when(text.rlike(NUMERIC_TEXT), F.trim(text).try_cast("double"))


def _with_parts(df: DataFrame, doc: str, key: str, prefix: str) -> tuple[DataFrame, Column, Column]:
    keys, text = f"__{prefix}_keys", f"__{prefix}_text"
    out = df.withColumns({keys: top_level_keys(F.col(doc)), text: value_text(F.col(doc), key)})
    return out, F.col(keys), F.col(text)


def with_document_number(
    df: DataFrame,
    doc: str,
    output: str,
    key: str = THRESHOLD_KEY,
    strict: bool = True,
    problem: str | None = None,
    what: str = "settings document",
) -> DataFrame:
    """``df`` with ``output`` = top-level ``key`` of the JSON document in ``doc`` as a double.

    With ``strict`` an invalid document fails the query (only rows of ``df`` are checked, so callers
    choose rows first). With ``problem`` the reason a document is invalid, or null, is added too.
    """
    parts, keys, text = _with_parts(df, doc, key, output)
    value = number_from_text(text)
    if strict or problem:
        # A projection of its own, so that the document is checked once for both uses.
        parts = parts.withColumn(f"__{output}_problem", problem_of(F.col(doc), keys, text))
    reason = F.col(f"__{output}_problem")
    if strict:
        failure = F.raise_error(F.concat(F.lit(f"invalid {what}: "), reason)).cast("double")
        value = F.when(reason.isNotNull(), failure).otherwise(value)
    columns = {output: value}
    if problem:
        columns[problem] = reason
    return parts.withColumns(columns).drop(f"__{output}_keys", f"__{output}_text", f"__{output}_problem")


def with_document_problem(df: DataFrame, doc: str, output: str, key: str = THRESHOLD_KEY) -> DataFrame:
    """``df`` with ``output`` = why the document in ``doc`` cannot yield ``key``, or null."""
    parts, keys, text = _with_parts(df, doc, key, output)
    return parts.withColumn(output, problem_of(F.col(doc), keys, text)).drop(
        f"__{output}_keys", f"__{output}_text"
    )


def document_problem(c: Column | str, key: str = THRESHOLD_KEY) -> Column:
    """``problem_of`` as one expression."""
    return problem_of(c, top_level_keys(c), value_text(c, key))


def json_number(c: Column | str, key: str = THRESHOLD_KEY) -> Column:
    """Top-level ``key`` of a JSON document as a double, without validation."""
    return number_from_text(value_text(c, key))
