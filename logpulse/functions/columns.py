"""Column expressions: time buckets, bands, rounding and the alert formulas.

Everything here composes pyspark.sql.functions, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = ["as_timestamp", "bucket_start", "band", "binary_entropy", "confidence",
           "hours_before", "seconds_before", "clean_zero", "MICROS"]

MICROS = 1_000_000

# Levels the features count, compared exactly.
ERROR = "ERROR"
WARN = "WARN"


def as_timestamp(value) -> Column:
    """A timestamp literal from a datetime (taken as UTC when naive) or ISO text."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp()) * MICROS + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def bucket_start(ts: Column, width_seconds: int) -> Column:
    """Start of the half-open bucket of `width_seconds` holding ts, aligned to the epoch."""
    width = int(width_seconds * MICROS)
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def seconds_before(ts: Column, seconds: int) -> Column:
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))


def hours_before(ts: Column, hours: int) -> Column:
    return ts - F.make_dt_interval(F.lit(0), F.lit(hours))


def band(value: Column, medium: float, high: float) -> Column:
    """low / medium / high, with each cut point in the higher band."""
    return (F.when(value >= high, "high").when(value >= medium, "medium")
            .when(value.isNotNull(), "low"))


def clean_zero(value: Column) -> Column:
    """Turn a negative zero into zero, leaving every other value as it is."""
    return F.when(value == 0, F.lit(0.0)).otherwise(value)


def binary_entropy(unique: Column, total: Column) -> Column:
    """-p log2(p) - (1-p) log2(1-p), p = unique/total, with 1e-9 guards, to 4 places."""
    p = F.try_divide(unique.cast("double"), total.cast("double"))
    raw = -p * F.log2(p + 1e-9) - (1 - p) * F.log2(1 - p + 1e-9)
    return clean_zero(F.bround(raw, 4))


def confidence(raw_score: Column) -> Column:
    """min(round(|score| / 0.1 * 100, 1), 100), rounding half to even; null without a score."""
    return F.when(raw_score.isNotNull(), F.least(F.bround(F.abs(raw_score) / 0.1 * 100, 1), F.lit(100.0)))
