"""Time helpers: interval lengths, epoch-aligned buckets, hour and day truncation."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
    "week": 604_800_000_000,
}


def interval_micros(length: str | int | float) -> int:
    """'1 minute', '30 seconds', '5 minutes' ... as microseconds; a number is seconds."""
    if isinstance(length, (int, float)):
        return int(length * 1_000_000)
    match = re.fullmatch(r"\s*(\d+(?:\.\d+)?)\s*([a-z]+?)s?\s*", length.lower())
    if not match or match.group(2) not in _UNITS:
        raise ValueError(f"unsupported interval: {length!r}")
    return int(float(match.group(1)) * _UNITS[match.group(2)])


def bucket_start(ts: Column, length: str | int | float) -> Column:
    """Start of the epoch-aligned [start, start + length) bucket holding ts."""
    size = interval_micros(length)
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(size)))


def shift(ts: Column, length: str | int | float, sign: int = 1) -> Column:
    """ts plus (or minus) an interval, at microsecond precision."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(sign * interval_micros(length)))


def hour_of(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def seconds_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
