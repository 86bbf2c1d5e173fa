"""Time-bucketed statistics for the stats endpoints and dashboard panels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.functions.columns import as_timestamp, band
from logpulse.operators.search import _utc, between_times, check_hours, since_hours

PIVOT_LEVELS = ["ERROR", "WARN", "INFO", "DEBUG"]


def hourly_level_counts(logs: DataFrame, as_of, hours: int | None = None,
                        service: str | None = None) -> DataFrame:
    """Rows per (hour, level) over the trailing hours, newest hour first."""
    hours = check_hours(hours)
    rows = since_hours(logs, "timestamp", as_of, hours)
    if service:
        rows = rows.filter(F.col("service") == F.lit(service))
    return level_counts(rows).orderBy(F.col("hour").desc(), F.col("level").asc())


def level_counts(rows: DataFrame) -> DataFrame:
    """Rows per (hour, level); the level text is compared exactly."""
    return (rows.groupBy(F.date_trunc("hour", "timestamp").alias("hour"), "level")
            .agg(F.count(F.lit(1)).alias("count")))


def level_pivot(counts: DataFrame) -> DataFrame:
    """One row per hour with zero-filled ERROR, WARN, INFO and DEBUG counts."""
    sums = [F.sum(F.when(F.col("level") == lvl, F.col("count")).otherwise(F.lit(0)))
            .cast("bigint").alias(f"{lvl.lower()}_count") for lvl in PIVOT_LEVELS]
    return counts.groupBy("hour").agg(*sums).orderBy(F.col("hour").desc())


def minute_counts(rows: DataFrame) -> DataFrame:
    """Rows and ERROR rows per (minute, service)."""
    return (rows.groupBy(F.date_trunc("minute", "timestamp").alias("time"), "service")
            .agg(F.count(F.lit(1)).alias("volume"),
                 F.count_if(F.col("level") == "ERROR").alias("errors")))


def error_rate(errors, total):
    return F.bround(F.try_divide(errors, total) * 100, 2)


def volume_series(logs: DataFrame, start, end) -> DataFrame:
    """Rows per minute and service in [start, end], oldest first."""
    rows = between_times(logs, "timestamp", start, end)
    return (rows.groupBy(F.date_trunc("minute", "timestamp").alias("time"), "service")
            .agg(F.count(F.lit(1)).alias("volume")).orderBy("time", "service"))


def error_rate_series(logs: DataFrame, start, end) -> DataFrame:
    """ERROR percentage per minute and service in [start, end], with its panel band."""
    rows = between_times(logs, "timestamp", start, end)
    per_minute = minute_counts(rows)
    rate = error_rate(F.col("errors"), F.col("volume"))
    return (per_minute.select("time", "service", rate.alias("error_rate"))
            .withColumn("band", band(F.col("error_rate"), 5, 20)).orderBy("time", "service"))


def service_health(logs: DataFrame, as_of, minutes: int = 5,
                   include_silent: bool = False) -> DataFrame:
    """is_up = 1 for services with a row in [as_of - minutes, as_of].

    With include_silent every service of the table appears, silent ones with
    is_up = 0; this is one aggregation over the table, not a join.
    """
    as_of = _utc(as_of)
    start = as_of - dt.timedelta(minutes=minutes)
    if not include_silent:
        recent = between_times(logs, "timestamp", start, as_of)
        return (recent.select("service").distinct()
                .select("service", F.lit(1).alias("is_up")).orderBy("service"))
    in_window = F.col("timestamp").between(as_timestamp(start), as_timestamp(as_of))
    return (logs.groupBy("service")
            .agg(F.max(F.when(in_window, 1).otherwise(0)).cast("int").alias("is_up"))
            .orderBy("service"))


def hourly_anomaly_stats(anomalies: DataFrame, as_of, hours: int | None = None) -> DataFrame:
    """Detections and mean confidence (1 place) per (hour, service), newest first."""
    hours = check_hours(hours)
    rows = since_hours(anomalies, "detected_at", as_of, hours)
    return (rows.groupBy(F.date_trunc("hour", "detected_at").alias("hour"), "service")
            .agg(F.count(F.lit(1)).alias("anomaly_count"),
                 F.bround(F.avg("confidence"), 1).alias("avg_confidence"))
            .orderBy(F.col("hour").desc(), F.col("service").asc()))


def anomaly_overview(stats: DataFrame) -> DataFrame:
    """Total detections and the unweighted mean of hourly means, 0 decimals half up."""
    return stats.agg(
        F.coalesce(F.sum("anomaly_count"), F.lit(0)).cast("bigint").alias("total_anomalies"),
        F.coalesce(F.round(F.avg("avg_confidence"), 0), F.lit(0.0)).cast("double")
        .alias("avg_confidence"))
