"""Training history and retrain bookkeeping over feature vectors.

The history caps are top-k per key (`row_number() <= k`); Spark applies them
as a window group limit before the shuffle.  Observation numbers are computed
in two levels (within a day, then an offset from the earlier days) so one
long-lived service is never numbered by a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GLOBAL_CAP = 1440
SEASONAL_CAP = 60
MIN_POINTS = 20
RETRAIN_EVERY = 60

VECTOR_VALUES = ["error_count", "warn_count", "total_logs", "error_ratio", "unique_hosts",
                 "error_burst", "message_entropy"]


def rolling_history(vectors: DataFrame, cap: int = GLOBAL_CAP) -> DataFrame:
    """Latest `cap` vectors per service; recency 1 is the newest."""
    w = Window.partitionBy("service").orderBy(F.col("window_end").desc())
    ranked = vectors.withColumn("recency", F.row_number().over(w))
    return ranked.filter(F.col("recency") <= cap).select(
        "service", "window_end", F.col("recency").cast("int"), "hour", *VECTOR_VALUES)


def seasonal_history(vectors: DataFrame, cap: int = SEASONAL_CAP) -> DataFrame:
    """Latest `cap` vectors per (service, UTC hour of window_start)."""
    w = Window.partitionBy("service", "hour").orderBy(F.col("window_end").desc())
    ranked = vectors.withColumn("recency", F.row_number().over(w))
    return ranked.filter(F.col("recency") <= cap).select(
        "service", "hour", "window_end", F.col("recency").cast("int"), *VECTOR_VALUES)


def number_observations(vectors: DataFrame, key: str = "service",
                        order: str = "window_end") -> DataFrame:
    """Add n, the 1-based position of each row in `order` within `key`.

    Rows are numbered within (key, day), and each day is offset by the row
    count of the key's earlier days, taken from a small per-day count table.
    """
    day = F.to_date(order)
    with_day = vectors.withColumn("__day", day)
    local = with_day.withColumn(
        "__local", F.row_number().over(Window.partitionBy(key, "__day").orderBy(order)))
    per_day = with_day.groupBy(key, "__day").agg(F.count(F.lit(1)).alias("__rows"))
    before = Window.partitionBy(key).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.withColumn("__offset", F.coalesce(F.sum("__rows").over(before), F.lit(0)))
    return (local.join(offsets.select(key, "__day", "__offset"), [key, "__day"])
            .withColumn("n", (F.col("__offset") + F.col("__local")).cast("bigint"))
            .drop("__day", "__local", "__offset"))


def retrain_points(vectors: DataFrame, min_points: int = MIN_POINTS,
                   every: int = RETRAIN_EVERY) -> DataFrame:
    """Mark global and hour-of-day retrains and the global model version in force.

    The history includes the current vector, so the first global fit succeeds
    at n = min_points; until then every observation retries.
    """
    numbered = number_observations(vectors.select("service", "window_end"))
    n = F.col("n")
    version = F.when(n < min_points, F.lit(0)).otherwise(
        F.lit(1) + F.floor(n / every) - F.floor(F.lit(min_points) / every))
    return numbered.select(
        "service", "window_end", "n",
        ((n <= min_points) | (n % every == 0)).alias("global_retrain"),
        version.cast("bigint").alias("global_version"),
        (n % every == 0).alias("seasonal_retrain"))


def contamination_rule(n_points: Column, mean: Column, std: Column,
                       min_points: int = MIN_POINTS) -> Column:
    """Share from the count, mean and population std of a service's error counts."""
    share = F.bround(F.least(F.greatest(std / mean * 0.05, F.lit(0.01)), F.lit(0.05)), 4)
    return (F.when(n_points < min_points, F.lit(0.05))
            .when(mean == 0, F.lit(0.02)).otherwise(share)).cast("double")


def contamination(history: DataFrame, min_points: int = MIN_POINTS) -> DataFrame:
    """Expected anomaly share per service from the spread of its error counts."""
    agg = history.groupBy("service").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.avg(F.col("error_count").cast("double")).alias("m"),
        F.stddev_pop(F.col("error_count").cast("double")).alias("s"))
    value = contamination_rule(F.col("n_points"), F.col("m"), F.col("s"), min_points)
    return agg.select("service", "n_points", value.alias("contamination"))
