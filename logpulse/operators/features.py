"""Per-service feature vectors: counts, error ratio, distinct hosts, error
burst and message entropy over fixed, trailing, hourly or sliding windows.

Every variant but the sliding one is a single hash aggregation keyed on (service, window): the
ten-second error burst is folded into the same pass as one conditional count
per bucket of the window, so no second scan or join is needed.  Keys combine
service with a time bucket, so one busy service spreads over many groups.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logpulse.functions.columns import (MICROS, as_timestamp, binary_entropy, bucket_start,
                                        seconds_before)
from logpulse.operators.search import _utc, between_times

VECTOR_COLUMNS = ["service", "window_start", "window_end", "hour", "error_count", "warn_count",
                  "total_logs", "error_ratio", "unique_hosts", "error_burst", "message_entropy"]
BASE_COLUMNS = ["error_count", "warn_count", "total_logs", "error_ratio", "unique_hosts"]

# Burst buckets folded into one aggregation at most; beyond this the burst is
# computed by a separate bucket aggregation.
MAX_INLINE_BUCKETS = 64

# Sliding windows are computed in spans of so many times their width.
SPAN_WINDOWS = 10
# Later than any time in microseconds.
NEVER = 2**63 - 1


def _bucket_index(ts: Column, start: Column, burst_seconds: int) -> Column:
    step = burst_seconds * MICROS
    return (F.floor(F.unix_micros(ts) / step) - F.floor(F.unix_micros(start) / step)).cast("int")


def _bucket_count(width_seconds: int, burst_seconds: int, aligned: bool) -> int:
    if aligned and width_seconds % burst_seconds == 0:
        return width_seconds // burst_seconds
    return math.ceil(width_seconds / burst_seconds) + 1


def _aggregates(burst_seconds: int | None, n_buckets: int, approx: bool) -> list[Column]:
    is_error = F.col("level") == "ERROR"
    aggs = [F.count_if(is_error).alias("error_count"),
            F.count_if(F.col("level") == "WARN").alias("warn_count"),
            F.count(F.lit(1)).alias("total_logs")]
    if approx:
        aggs += [F.hll_sketch_estimate(F.hll_sketch_agg("host", 12)).alias("unique_hosts"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("message", 12)).alias("unique_msgs")]
    else:
        aggs += [F.count_distinct("host").alias("unique_hosts"),
                 F.count_distinct("message").alias("unique_msgs")]
    if burst_seconds is not None:
        aggs += [F.count_if(is_error & (F.col("__bucket") == i)).alias(f"__b{i}")
                 for i in range(n_buckets)]
    return aggs


def _finish(agg: DataFrame, burst_seconds: int | None, n_buckets: int) -> DataFrame:
    if burst_seconds is None:
        burst = F.col("error_count")
    elif n_buckets == 1:
        burst = F.col("__b0")
    else:
        burst = F.greatest(*[F.col(f"__b{i}") for i in range(n_buckets)])
    out = (agg.withColumn("error_ratio", F.try_divide(F.col("error_count").cast("double"),
                                                      F.col("total_logs").cast("double")))
           .withColumn("error_burst", burst.cast("bigint"))
           .withColumn("message_entropy", binary_entropy(F.col("unique_msgs"), F.col("total_logs"))))
    return out.drop(*[c for c in out.columns if c.startswith("__b")])


def window_vectors(logs: DataFrame, width_seconds: int = 60, burst_seconds: int | None = 10,
                   approx: bool = False) -> DataFrame:
    """Feature vectors per (service, window), windows aligned to multiples of width.

    burst_seconds=None makes error_burst equal error_count (the history form).
    Output: VECTOR_COLUMNS plus unique_msgs.
    """
    start = bucket_start(F.col("timestamp"), width_seconds)
    rows = logs.select("service", "level", "host", "message", "timestamp",
                       start.alias("window_start"))
    n_buckets = 0
    if burst_seconds is not None:
        n_buckets = _bucket_count(width_seconds, burst_seconds,
                                  aligned=(width_seconds % burst_seconds == 0))
        if n_buckets > MAX_INLINE_BUCKETS:
            return _window_vectors_two_step(rows, width_seconds, burst_seconds, approx)
        rows = rows.withColumn("__bucket", _bucket_index(F.col("timestamp"),
                                                         F.col("window_start"), burst_seconds))
    agg = rows.groupBy("service", "window_start").agg(*_aggregates(burst_seconds, n_buckets, approx))
    out = _finish(agg, burst_seconds, n_buckets)
    return _with_window_end(out, width_seconds)


def _with_window_end(df: DataFrame, width_seconds: int) -> DataFrame:
    end = F.timestamp_micros(F.unix_micros("window_start") + F.lit(width_seconds * MICROS))
    return (df.withColumn("window_end", end)
            .withColumn("hour", F.hour("window_start").cast("int"))
            .select(*VECTOR_COLUMNS, "unique_msgs"))


def _window_vectors_two_step(rows: DataFrame, width_seconds: int, burst_seconds: int,
                             approx: bool) -> DataFrame:
    """Wide windows: burst from a separate per-bucket count of ERROR rows, joined back."""
    base = _finish(rows.groupBy("service", "window_start").agg(*_aggregates(None, 0, approx)),
                   None, 0).drop("error_burst")
    errors = rows.filter(F.col("level") == "ERROR")
    bucket = bucket_start(F.col("timestamp"), burst_seconds)
    burst = (errors.groupBy("service", "window_start", bucket.alias("b")).count()
             .groupBy("service", "window_start").agg(F.max("count").alias("error_burst")))
    out = base.join(burst, ["service", "window_start"], "left") \
        .withColumn("error_burst", F.coalesce(F.col("error_burst"), F.lit(0)).cast("bigint"))
    return _with_window_end(out, width_seconds)


def base_features(logs: DataFrame, width_seconds: int = 60) -> DataFrame:
    v = window_vectors(logs, width_seconds, burst_seconds=None)
    return v.select("service", "window_start", "window_end", *BASE_COLUMNS)


def error_burst(logs: DataFrame, width_seconds: int = 60, burst_seconds: int = 10) -> DataFrame:
    """Largest ERROR count in any aligned burst bucket of each (service, window)."""
    start = bucket_start(F.col("timestamp"), width_seconds)
    rows = logs.select("service", "level", "timestamp", start.alias("window_start"))
    n = _bucket_count(width_seconds, burst_seconds, width_seconds % burst_seconds == 0)
    if n > MAX_INLINE_BUCKETS:
        return window_vectors(logs, width_seconds, burst_seconds).select(
            "service", "window_start", "error_burst")
    rows = rows.withColumn("__bucket", _bucket_index(F.col("timestamp"), F.col("window_start"),
                                                     burst_seconds))
    is_error = F.col("level") == "ERROR"
    agg = rows.groupBy("service", "window_start").agg(
        *[F.count_if(is_error & (F.col("__bucket") == i)).alias(f"__b{i}") for i in range(n)])
    burst = F.greatest(*[F.col(f"__b{i}") for i in range(n)]) if n > 1 else F.col("__b0")
    return agg.select("service", "window_start", burst.cast("bigint").alias("error_burst"))


def message_entropy(logs: DataFrame, width_seconds: int = 60) -> DataFrame:
    start = bucket_start(F.col("timestamp"), width_seconds)
    agg = (logs.groupBy("service", start.alias("window_start"))
           .agg(F.count_distinct("message").alias("unique_msgs"),
                F.count(F.lit(1)).alias("total_logs")))
    return agg.withColumn("message_entropy",
                          binary_entropy(F.col("unique_msgs"), F.col("total_logs")))


def feature_vectors(logs: DataFrame, width_seconds: int = 60, burst_seconds: int = 10) -> DataFrame:
    """The seven-feature vector per (service, window) that the models score."""
    return window_vectors(logs, width_seconds, burst_seconds).select(*VECTOR_COLUMNS)


def historical_features(logs: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Minute vectors of the trailing hours (no upper bound), burst = error_count."""
    since = _utc(as_of) - dt.timedelta(hours=hours)
    rows = between_times(logs, "timestamp", since)
    return window_vectors(rows, 60, burst_seconds=None).select(*VECTOR_COLUMNS)


def hourly_feature_vectors(logs: DataFrame) -> DataFrame:
    """One vector per (service, clock hour) over the whole table, burst = error_count."""
    return window_vectors(logs, 3600, burst_seconds=None).select(*VECTOR_COLUMNS)


def approx_feature_vectors(logs: DataFrame, width_seconds: int = 60) -> DataFrame:
    """Estimated distinct hosts and messages per (service, window), from sketches of 4096 counters."""
    start = bucket_start(F.col("timestamp"), width_seconds)
    agg = (logs.groupBy("service", start.alias("window_start"))
           .agg(F.count(F.lit(1)).alias("total_logs"),
                F.hll_sketch_estimate(F.hll_sketch_agg("host", 12)).alias("h"),
                F.hll_sketch_estimate(F.hll_sketch_agg("message", 12)).alias("m")))
    return agg.select("service", "window_start", "total_logs",
                      F.greatest(F.col("h"), F.lit(1)).cast("double").alias("unique_hosts_est"),
                      F.greatest(F.col("m"), F.lit(1)).cast("double").alias("unique_msgs_est"))


def trailing_features(logs: DataFrame, as_of, width_seconds: int = 60,
                      burst_seconds: int = 10) -> DataFrame:
    """The live vector per service over [as_of - width, as_of)."""
    as_of = _utc(as_of)
    start = as_of - dt.timedelta(seconds=width_seconds)
    rows = between_times(logs, "timestamp", start, as_of).filter(
        F.col("timestamp") < as_timestamp(as_of))
    n = math.ceil(width_seconds / burst_seconds) + 1
    rows = rows.withColumn("__bucket", _bucket_index(F.col("timestamp"), as_timestamp(start),
                                                     burst_seconds))
    agg = rows.groupBy("service").agg(*_aggregates(burst_seconds, n, False))
    return _finish(agg, burst_seconds, n).select(
        "service", *BASE_COLUMNS, "error_burst", "message_entropy")


# ------------------------------------------------------------- sliding windows

def sliding_features(logs: DataFrame, width_seconds: int = 60, slide_seconds: int = 5,
                     burst_seconds: int = 10, tasks: int | None = None) -> DataFrame:
    """Feature vectors over windows of `width` sliding by `slide`.

    Rows are shuffled once, by service and span of time, to `tasks` tasks; those near the edge of a span go to
    two.  A window's rows then lie in one task.  Hosts and messages, told apart by 64-bit
    hashes, count for a window at their last row in it, so no set of them is kept.
    """
    width, slide = width_seconds * MICROS, slide_seconds * MICROS

    def aligned(micros: Column, step: int) -> Column:
        return micros - F.pmod(micros, F.lit(step))

    at, span = F.unix_micros("timestamp"), SPAN_WINDOWS * width
    rows = logs.where(F.col("timestamp").isNotNull()).select(
        "service", "level", at.alias("at"), aligned(at - width, slide).alias("before"), aligned(at, slide).alias("newest"),
        *[F.when(F.col(name).isNotNull(), F.xxhash64(name)).alias(name) for name in ("host", "message")])
    rows = rows.withColumn("oldest", F.col("before") + slide).drop("before")
    rows = rows.withColumn("span", F.explode(F.array_distinct(F.array(aligned(F.col("oldest"), span), aligned(F.col("newest"), span)))))
    rows = rows.repartition(*([tasks] if tasks else []), "service", "span")
    for name in ("host", "message"):
        following = F.lead("at", 1, NEVER).over(Window.partitionBy("service", "span", name).orderBy("at"))
        rows = rows.withColumn(f"next_{name}", F.when(F.col(name).isNotNull(), following))

    end = F.col("start") + width
    keys = ["service", "span", "start"]
    counted = (rows.withColumn("start", F.explode(F.sequence("oldest", "newest", F.lit(slide))))
               .where(aligned(F.col("start"), span) == F.col("span"))
               .groupBy(*keys, aligned(F.col("at"), burst_seconds * MICROS).alias("bucket"))
               .agg(F.count_if(F.col("level") == "ERROR").alias("errors"), F.count_if(F.col("level") == "WARN").alias("warnings"),
                    F.count(F.lit(1)).alias("n"), F.count_if(F.col("next_host") >= end).alias("hosts"),
                    F.count_if(F.col("next_message") >= end).alias("messages")))
    agg = counted.groupBy(*keys).agg(
        F.sum("errors").alias("error_count"), F.sum("warnings").alias("warn_count"), F.sum("n").alias("total_logs"),
        F.sum("hosts").alias("unique_hosts"), F.sum("messages").alias("unique_msgs"), F.max("errors").alias("error_burst"))
    window_start = F.timestamp_micros("start")
    return agg.select(
        "service", window_start.alias("window_start"), F.timestamp_micros(end).alias("window_end"),
        F.hour(window_start).alias("hour"), "error_count", "warn_count", "total_logs",
        F.try_divide(F.col("error_count").cast("double"), F.col("total_logs").cast("double")).alias("error_ratio"),
        "unique_hosts", "error_burst",
        binary_entropy(F.col("unique_msgs"), F.col("total_logs")).alias("message_entropy"))


__all__ = ["window_vectors", "base_features", "error_burst", "message_entropy",
           "feature_vectors", "historical_features", "hourly_feature_vectors",
           "approx_feature_vectors", "trailing_features", "sliding_features",
           "seconds_before", "VECTOR_COLUMNS"]
