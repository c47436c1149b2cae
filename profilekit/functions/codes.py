"""Small value mappings: coded categories, flags, defaults and strict integer casts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vehicle status codes and their labels.
STATUS_LABELS = {1: "Activated", 0: "Deactivated", 4: "UAT"}

# Fuel-alert threshold used when a device has no usable setting.
DEFAULT_THRESHOLD = 12.0

# Calibration files uploaded as spreadsheets carry this exact, case-sensitive suffix.
SPREADSHEET_SUFFIX = ".xlsx"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_codes(c: Column | str, labels: Mapping[int, str] = STATUS_LABELS) -> Column:
    """The label of a code; any other code, or null, gives null (the row is kept)."""
    pairs = []
    for code, label in labels.items():
        pairs += [F.lit(code), F.lit(label)]
    return F.try_element_at(F.create_map(*pairs), _col(c))


def suffix_flag(c: Column | str, suffix: str = SPREADSHEET_SUFFIX) -> Column:
    """1 when the string ends with ``suffix`` exactly (case-sensitive, untrimmed), else 0; null gives 0."""
    return F.when(_col(c).endswith(suffix), F.lit(1)).otherwise(F.lit(0))


def member_flag(c: Column | str, members: Iterable[str]) -> Column:
    """True when the value equals one of ``members`` exactly; false otherwise, null included."""
    return F.coalesce(_col(c).isin(list(members)), F.lit(False))


def fill_default(c: Column | str, default: float = DEFAULT_THRESHOLD) -> Column:
    """The double unchanged, or ``default`` when it is null or NaN; zero stays zero."""
    col = _col(c)
    return F.coalesce(F.nanvl(col, F.lit(None).cast("double")), F.lit(float(default)))


def to_long_strict(c: Column | str, name: str = "value") -> Column:
    """Cast to a nullable 64-bit integer; NaN gives null and a fractional number fails the query.

    A plain cast would truncate 1.5 to 1 silently, so whole-number values are checked first.
    Integer input passes through unchanged.
    """
    col = _col(c)
    clean = F.when(~F.isnan(col), col)
    fractional = (clean % 1) != 0
    failure = F.raise_error(F.lit(f"{name} holds a fractional number")).cast("long")
    return F.when(fractional, failure).otherwise(clean.cast("long"))
