"""Epoch and timestamp helpers (all UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_epoch_seconds(c: Column | str) -> Column:
    """Epoch seconds (bigint) to a UTC timestamp."""
    return F.timestamp_seconds(_col(c))


def from_epoch_millis(c: Column | str) -> Column:
    """Epoch milliseconds (bigint) to a UTC timestamp."""
    return F.timestamp_millis(_col(c))


def epoch_millis(c: Column | str) -> Column:
    """A timestamp as epoch milliseconds, floored."""
    return F.unix_millis(_col(c))


def epoch_micros(c: Column | str) -> Column:
    """A timestamp as epoch microseconds."""
    return F.unix_micros(_col(c))


def seconds_interval(seconds: int | float) -> str:
    """A duration string Spark's window functions accept."""
    if float(seconds).is_integer():
        return f"{int(seconds)} seconds"
    return f"{int(round(seconds * 1_000_000))} microseconds"


def window_label(start: Column | str, end: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """A readable ``[start, end)`` label for a window (bounds formatted in the session time zone)."""
    return F.format_string("[%s, %s)", F.date_format(_col(start), fmt), F.date_format(_col(end), fmt))
