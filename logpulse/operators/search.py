"""Log search and detection listings: time ranges, filters, top-k and labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logpulse.functions.columns import as_timestamp, band, hours_before

LOG_RESULT_COLUMNS = ["timestamp", "level", "service", "host", "message", "trace_id", "user_id"]
ANOMALY_ORDER = ["service", "confidence", "raw_score", "error_count", "warn_count",
                 "total_logs", "error_ratio", "unique_hosts"]

DEFAULT_LIMIT = 100
MAX_LIMIT = 1000
DEFAULT_HOURS = 24
MAX_HOURS = 168


def _utc(value) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def check_limit(limit: int | None, default: int = DEFAULT_LIMIT, cap: int = MAX_LIMIT) -> int:
    if limit is None:
        return default
    if limit < 0:
        raise ValueError(f"limit must not be negative, got {limit}")
    if limit > cap:
        raise ValueError(f"limit must be at most {cap}, got {limit}")
    return int(limit)


def check_hours(hours: int | None, default: int = DEFAULT_HOURS, cap: int = MAX_HOURS) -> int:
    if hours is None:
        return default
    if hours < 0 or hours > cap:
        raise ValueError(f"hours must be between 0 and {cap}, got {hours}")
    return int(hours)


def between_times(df: DataFrame, column: str, start=None, end=None) -> DataFrame:
    """Keep start <= column <= end (either bound optional).

    When the table is partitioned by `day` (the UTC date of `column`) the same
    bounds are also applied to `day`, so Spark prunes whole day folders before
    reading any file.
    """
    cond = F.lit(True)
    day_cond = F.lit(True)
    if start is not None:
        start = _utc(start)
        cond = cond & (F.col(column) >= as_timestamp(start))
        day_cond = day_cond & (F.col("day") >= F.lit(start.date()))
    if end is not None:
        end = _utc(end)
        cond = cond & (F.col(column) <= as_timestamp(end))
        day_cond = day_cond & (F.col("day") <= F.lit(end.date()))
    if "day" in df.columns:
        df = df.filter(day_cond)
    return df.filter(cond)


def time_range(logs: DataFrame, start, end=None) -> DataFrame:
    """Stored logs with start <= timestamp <= end; no upper bound without end."""
    return between_times(logs, "timestamp", start, end)


def filter_logs(logs: DataFrame, service: str | None = None, level: str | None = None) -> DataFrame:
    """Equality on service (exact) and on level (argument upper-cased); '' means no filter."""
    if service:
        logs = logs.filter(F.col("service") == F.lit(service))
    if level:
        logs = logs.filter(F.col("level") == F.lit(level.upper()))
    return logs


def message_contains(text: str) -> Column:
    """Case-insensitive literal substring test on message (Unicode lower-casing)."""
    return F.contains(F.lower(F.col("message")), F.lower(F.lit(text)))


def search_messages(logs: DataFrame, text: str | None) -> DataFrame:
    if not text:
        return logs
    return logs.filter(message_contains(text))


def ranked_top(df: DataFrame, order: list[Column], limit: int) -> DataFrame:
    """The first `limit` rows in `order`, numbered 1, 2, ... as `rank`.

    orderBy + limit plans as a distributed top-k (TakeOrderedAndProject); the
    numbering then runs over at most `limit` rows.
    """
    top = df.orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def search_logs(logs: DataFrame, start=None, end=None, service: str | None = None,
                level: str | None = None, search: str | None = None,
                limit: int | None = None, as_of=None) -> DataFrame:
    """Log search: time range, service, level and message filters, newest first.

    start defaults to one hour before as_of (the current time when absent),
    even when end is given.
    """
    limit = check_limit(limit)
    if start is None:
        start = _utc(as_of or utc_now()) - dt.timedelta(hours=1)
    rows = search_messages(filter_logs(time_range(logs, start, end), service, level), search)
    order = [F.col("timestamp").desc()] + [F.col(c).asc_nulls_first() for c in LOG_RESULT_COLUMNS[1:]]
    return ranked_top(rows.select(*LOG_RESULT_COLUMNS), order, limit).select(
        F.col("rank").cast("int"), *LOG_RESULT_COLUMNS)


def list_services(logs: DataFrame) -> DataFrame:
    """Distinct services over the whole table, sorted by code point."""
    return logs.select("service").distinct().orderBy("service")


def list_anomalies(anomalies: DataFrame, as_of=None, hours: int | None = None,
                   service: str | None = None, limit: int | None = None) -> DataFrame:
    """Detections of the trailing hours, optionally of one service, newest first."""
    hours = check_hours(hours)
    limit = check_limit(limit)
    since = _utc(as_of or utc_now()) - dt.timedelta(hours=hours)
    rows = between_times(anomalies, "detected_at", since)
    if service:
        rows = rows.filter(F.col("service") == F.lit(service))
    cols = ["detected_at"] + ANOMALY_ORDER
    order = [F.col("detected_at").desc()] + [F.col(c).asc_nulls_first() for c in ANOMALY_ORDER]
    return ranked_top(rows.select(*cols), order, limit).select(F.col("rank").cast("int"), *cols)


def confidence_series(anomalies: DataFrame, start, end) -> DataFrame:
    """(time, service, confidence) of detections in [start, end], oldest first."""
    rows = between_times(anomalies, "detected_at", start, end)
    return (rows.select(F.col("detected_at").alias("time"), "service", "confidence")
            .orderBy("time"))


def top_error_messages(logs: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent (service, message) pairs among rows with level exactly ERROR."""
    counts = (logs.filter(F.col("level") == "ERROR").groupBy("service", "message")
              .agg(F.count(F.lit(1)).alias("count")))
    order = [F.col("count").desc(), F.col("service").asc_nulls_first(),
             F.col("message").asc_nulls_first()]
    return ranked_top(counts, order, k).select(
        F.col("rank").cast("int"), "service", "message", "count",
        band(F.col("count"), 10, 50).alias("band"))


def incident_type(total_logs: Column, error_ratio: Column) -> Column:
    """First rule that holds: volume_storm, error_spike, high_error_ratio, silence, anomaly."""
    return (F.when((total_logs > 50) & (error_ratio < 0.1), "volume_storm")
            .when(error_ratio > 0.4, "error_spike")
            .when(error_ratio > 0.15, "high_error_ratio")
            .when(total_logs == 0, "silence")
            .otherwise("anomaly"))


def classify_incidents(anomalies: DataFrame) -> DataFrame:
    return anomalies.withColumn("incident_type",
                                incident_type(F.col("total_logs"), F.col("error_ratio")))


def incident_timeline(anomalies: DataFrame, k: int = 100) -> DataFrame:
    """Newest k detections with rounded confidence, error percentage and incident type."""
    cols = ["detected_at"] + ANOMALY_ORDER
    order = [F.col("detected_at").desc()] + [F.col(c).asc_nulls_first() for c in ANOMALY_ORDER]
    top = ranked_top(anomalies.select(*cols), order, k)
    return top.select(
        F.col("rank").cast("int"), "detected_at", "service",
        F.bround("confidence", 1).alias("confidence"), "error_count", "warn_count",
        "total_logs", F.bround(F.col("error_ratio") * 100, 1).alias("error_pct"),
        incident_type(F.col("total_logs"), F.col("error_ratio")).alias("incident_type"))


def severity_bands(anomalies: DataFrame) -> DataFrame:
    """Bands the interface colours by: cuts at 40 and 75 for confidence and error percentage."""
    return anomalies.select(
        "detected_at", "service", "confidence", "error_ratio",
        band(F.col("confidence"), 40, 75).alias("confidence_band"),
        band(F.col("error_ratio") * 100, 40, 75).alias("error_band"))


def since_hours(df: DataFrame, column: str, as_of, hours: int) -> DataFrame:
    """Rows with column >= as_of - hours, with no upper bound."""
    return between_times(df, column, _utc(as_of) - dt.timedelta(hours=hours))


__all__ = ["time_range", "filter_logs", "search_messages", "search_logs", "list_services",
           "list_anomalies", "confidence_series", "top_error_messages", "classify_incidents",
           "incident_timeline", "severity_bands", "incident_type", "ranked_top",
           "between_times", "since_hours", "hours_before"]


def error_patterns(logs: DataFrame) -> DataFrame:
    """ERROR messages that differ only in numbers, counted per service."""
    pattern = F.regexp_replace("message", "[0-9]+", "#")
    return (logs.filter(F.col("level") == "ERROR").groupBy("service", pattern.alias("pattern"))
            .agg(F.count(F.lit(1)).alias("count"), F.countDistinct("message").alias("messages"),
                 F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
                 F.countDistinct(F.nullif("user_id", F.lit(""))).alias("users")))


def alert_episodes(anomalies: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Detections of a service with at most `gap_seconds` between them, as one episode.

    Session windows merge before and after the shuffle.  Windows that touch are joined, so
    detections exactly that far apart belong together.
    """
    episode = F.session_window("detected_at", f"{gap_seconds} seconds")
    return (anomalies.distinct().groupBy("service", episode)
            .agg(F.min("detected_at").alias("started_at"), F.max("detected_at").alias("ended_at"),
                 F.count(F.lit(1)).alias("detections"), F.max("confidence").alias("max_confidence"),
                 F.min("raw_score").alias("min_raw_score"), F.max("error_ratio").alias("max_error_ratio"),
                 F.max("error_count").alias("max_error_count"))
            .drop("session_window"))


def correlate_traces(logs: DataFrame) -> DataFrame:
    """Per trace: when it ran, the services it passed in order, and its first error.

    Rows without a trace are left out and equal rows count once.  Rows are summed up per trace and
    service first, so the list of a trace holds one entry per service, however many rows it has.
    Ties in time go to the lowest service, then the lowest message.
    """
    error = F.col("level") == "ERROR"
    passed = (logs.where("trace_id <> ''").distinct().groupBy("trace_id", "service").agg(
        F.min("timestamp").alias("from"), F.max("timestamp").alias("to"),
        F.count(F.lit(1)).alias("n"), F.count_if(error).alias("failed"),
        F.min(F.when(error, F.struct("timestamp", "service", "message"))).alias("error")))
    return passed.groupBy("trace_id").agg(
        F.min("from").alias("started_at"), F.max("to").alias("ended_at"),
        F.sum("n").alias("logs"), F.sum("failed").alias("errors"),
        F.array_sort(F.collect_list(F.struct("from", "service")))["service"].alias("services"),
        F.min("error").alias("error")).select(
        "trace_id", "started_at", "ended_at", "logs", "errors", "services",
        *[F.col(f"error.{part}").alias(f"first_error_{name}")
          for part, name in (("timestamp", "at"), ("service", "service"), ("message", "message"))])
