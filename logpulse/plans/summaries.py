"""Small summaries of the logs that outlive them.

Each batch of logs leaves a row for every service and day in it: exact counts, and sketches of the
distinct hosts, messages and users.  Counts add up and sketches merge, so a day, week or month is read from the
summaries of its days, and late logs are just another batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.plans.storage import path_exists
from logpulse.session import prepare, scratch_path
from logpulse.sources.tables import read_logs

#: Log2 of a sketch's counters: a standard error of 1.6 %.
SKETCH_SIZE = 12
#: Days, weeks and months.
SPANS = (1, 7, 30)
_DISTINCT = {"hosts": "host", "msgs": "message", "users": "user_id"}


def _sketch(text: Column) -> Column:
    # Sketches pass over empty texts, so each gets a mark.
    return F.hll_sketch_agg(F.concat(F.lit("="), text), SKETCH_SIZE)


def daily_summaries(logs: DataFrame) -> DataFrame:
    """Counts and sketches for each service and UTC day; users without an id are left out."""
    rows = logs.withColumn("user_id", F.nullif("user_id", F.lit("")))
    return rows.groupBy("service", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("total_logs"), F.count_if(F.col("level") == "ERROR").alias("error_count"),
        F.count_if(F.col("level") == "WARN").alias("warn_count"),
        *[_sketch(F.col(column)).alias(name) for name, column in _DISTINCT.items()])


def add_logs(logs: DataFrame, path: str, batch: str) -> None:
    """Add the summaries of a batch of logs.  A batch that is there already adds nothing."""
    folder = f"{path}/batch={batch}"
    if not path_exists(logs.sparkSession, f"{folder}/_SUCCESS"):
        daily_summaries(logs).coalesce(1).write.mode("append").parquet(folder)


def span_metrics(summaries: DataFrame, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """For every date and span, the figures of the services that logged in the `days` dates ending with it."""
    last = summaries.agg(F.max("day")).first()[0]

    def dates(span: int) -> Column:
        """The dates whose span of this length holds a row's day."""
        return F.transform(F.sequence(F.lit(0), F.lit(span - 1)), lambda later: F.struct(
            F.date_add("day", later).alias("day"), F.lit(span).alias("days")))

    spread = summaries.withColumn("of", F.explode(F.flatten(F.array(*map(dates, spans))))).drop("day").select("*", "of.*").where(F.col("day") <= F.lit(last))
    return spread.groupBy("service", "day", "days").agg(
        *[F.sum(name).alias(name) for name in ("total_logs", "error_count", "warn_count")],
        *[F.hll_sketch_estimate(F.hll_union_agg(name)).cast("double").alias(f"unique_{name}_est") for name in _DISTINCT])


def long_term_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volumes, errors and distinct hosts, messages and users of each service over a day, a week and 30 days."""
    path = scratch_path(prepare(spark), "log-summaries")
    add_logs(read_logs(spark, tables_dir), path, "all")
    return span_metrics(spark.read.parquet(path))
