"""Epoch seconds, instants and local wall-clock times.

Instants are ``TIMESTAMP`` (session-zone independent); local display times are
``TIMESTAMP_NTZ``. No function here depends on the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest epoch second that still converts: the last whole second of the nanosecond range of
# 64-bit timestamps (2262-04-11), beyond which values are taken to be in another unit.
MAX_EPOCH_SECONDS = 9_223_372_036

DISPLAY_ZONE = "Asia/Kolkata"

def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_epoch(c: Column | str) -> Column:
    """The epoch second when 0 <= v <= MAX_EPOCH_SECONDS, else null (negative, millisecond-sized)."""
    col = _col(c)
    return F.when(col.between(0, MAX_EPOCH_SECONDS), col)


def epoch_to_timestamp(c: Column | str) -> Column:
    """Epoch seconds to the UTC instant; out-of-range values and null give null."""
    return F.timestamp_seconds(valid_epoch(c))


def epoch_to_utc_ntz(c: Column | str) -> Column:
    """Epoch seconds to the UTC wall-clock time, without zone."""
    return F.timestamp_add("SECOND", valid_epoch(c), _epoch_ntz())


def epoch_to_local(c: Column | str, zone: str = DISPLAY_ZONE) -> Column:
    """Epoch seconds to the wall-clock time in ``zone`` of that instant, as TIMESTAMP_NTZ."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), epoch_to_utc_ntz(c))


def instant_to_local(c: Column | str, zone: str = DISPLAY_ZONE) -> Column:
    """An instant to the wall-clock time in ``zone``, as TIMESTAMP_NTZ."""
    utc_ntz = F.timestamp_add("MICROSECOND", F.unix_micros(_col(c)), _epoch_ntz())
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_ntz)


def parse_utc(c: Column | str) -> Column:
    """Text to an instant, by its offset or zone name; text without one is read as UTC; unparseable text gives null."""
    text = F.trim(_col(c))
    has_zone = text.rlike(r"(?i):\d{2}(\.\d+)?\s*([+-]\d{1,2}(:?\d{2})?|[a-z][a-z0-9_+/:-]*)$")
    text = F.regexp_replace(text, r"([+-]\d{2})(\d{2})$", "$1:$2")
    naive = text.try_cast("timestamp_ntz")
    from_naive = F.timestamp_seconds(F.lit(0)) + (naive - _epoch_ntz())
    return F.when(has_zone, text.try_cast("timestamp")).otherwise(from_naive)


def utc_instant(value: datetime) -> datetime:
    """A Python datetime as an aware UTC instant; a naive one is taken to be UTC."""
    if value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def instant_literal(value: datetime) -> Column:
    """A TIMESTAMP literal for an instant, independent of the session zone."""
    micros = int(round(utc_instant(value).timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))
