"""Scalar column helpers: casts, epoch formatting, zone conversion and processing time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_to_int(col: Column | str) -> Column:
    """Text to INT: after trimming ASCII spaces, an optional '-' and 1 to 10 ASCII digits
    whose value fits; anything else (empty, '12.0', 'x12', full-width digits) is NULL."""
    t = F.trim(_c(col), F.lit(" "))
    return F.when(t.rlike(r"^-?[0-9]{1,10}$"), t.try_cast("int"))


def to_millis(ts: Column | str) -> Column:
    """A timestamp truncated to millisecond precision (TIMESTAMP(3))."""
    return F.date_trunc("millisecond", _c(ts))


def epoch_millis_text(ms: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Epoch milliseconds as UTC text: whole seconds (floor of ms / 1000), formatted."""
    return F.date_format(utc_wall_time_of_seconds(F.floor(_c(ms) / 1000)), pattern)


def wall_time(instant: Column | str, zone: str) -> Column:
    """The wall-clock time of an instant in ``zone``, as a zone-less timestamp."""
    utc_wall = F.timestamp_add("MICROSECOND", F.unix_micros(_c(instant)),
                               F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)


def processing_time(clock: Column | str | None = None) -> Column:
    """The processing instant at millisecond precision: the query's current time (one
    value per micro-batch), or a given clock column, as tests use."""
    return to_millis(F.current_timestamp() if clock is None else _c(clock))


# Time helpers that do not depend on the session time zone: instants are UTC.

def utc_instant(text: str) -> Column:
    """A TIMESTAMP literal for a UTC wall time such as ``'2026-03-08 00:00:00'``."""
    return F.lit(text.replace(" ", "T") + "Z").cast("timestamp")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / 86_400_000_000).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The instant truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_c(ts)) / 3600) * 3600)


def ntz_as_utc_micros(ntz: Column | str) -> Column:
    """Microseconds since the epoch of a zone-less timestamp read as UTC wall time."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _c(ntz))


def utc_wall_time_of_seconds(seconds: Column | str) -> Column:
    """The UTC wall time of epoch seconds, as a zone-less timestamp."""
    return F.timestamp_add("SECOND", _c(seconds), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
