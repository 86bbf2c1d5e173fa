"""Day-partitioned folders of logs and detections, and appends that can be repeated.

Layout: `<table>/day=YYYY-MM-DD/part-*.parquet`.  Rows are range-partitioned
on (day, service, timestamp) before writing, so a busy day or service is split
across many writers instead of one, and each file is sorted by service, level
and time so Parquet min/max statistics skip row groups on lookups.  trace_id and
user_id carry Parquet bloom filters for point lookups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from logpulse.session import prepare
from logpulse.sources.schemas import ANOMALY_SCHEMA, LOG_SCHEMA

RETENTION_DAYS = 30

# Writer options: bloom filters on the id columns that lookups probe.
LOG_WRITE_OPTIONS = {
    "parquet.bloom.filter.enabled#trace_id": "true",
    "parquet.bloom.filter.enabled#user_id": "true",
}


def with_day(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField("day", DateType(), True)])


def _partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def write_day_table(df: DataFrame, path: str, time_column: str, cluster: list[str],
                    options: dict[str, str] | None = None, mode: str = "append") -> None:
    """Append `df` to a table partitioned by the UTC day of `time_column`."""
    spark = prepare(df.sparkSession)
    out = df.withColumn("day", F.to_date(time_column))
    out = (out.repartitionByRange(_partitions(spark), "day", cluster[0], time_column)
           .sortWithinPartitions("day", *cluster))
    writer = out.write.mode(mode).partitionBy("day")
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.parquet(path)


def write_log_table(logs: DataFrame, path: str, mode: str = "append") -> None:
    """Store log rows: day partitions, files ordered by service, level, timestamp."""
    write_day_table(logs, path, "timestamp", ["service", "level", "timestamp"],
                    LOG_WRITE_OPTIONS, mode)


def write_anomaly_table(anomalies: DataFrame, path: str, mode: str = "append") -> None:
    """Store detections: day partitions, files ordered by service, detected_at."""
    write_day_table(anomalies, path, "detected_at", ["service", "detected_at"], None, mode)


def read_day_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(with_day(schema)).option("basePath", path).parquet(path)


def read_log_table(spark: SparkSession, path: str, schema: StructType = LOG_SCHEMA) -> DataFrame:
    return read_day_table(spark, path, schema)


def read_anomaly_table(spark: SparkSession, path: str) -> DataFrame:
    return read_day_table(spark, path, ANOMALY_SCHEMA)


# ---------------------------------------------------------------- retention

def retention_cutoff(as_of: dt.datetime, days: int = RETENTION_DAYS) -> dt.datetime:
    """Rows whose time, cut to the second, is after this instant are kept."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return as_of - dt.timedelta(days=days)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


# ---------------------------------------------------------- idempotent append

def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jvm = _fs(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(path)))


def numbered_folders(spark: SparkSession, path: str) -> list[int]:
    """Numbers that name folders below `path`, in order."""
    fs, jvm = _fs(spark, path)
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{path}/*")) or []
    names = [status.getPath().getName() for status in found if status.isDirectory()]
    return sorted(int(name) for name in names if name.isdigit())


def touched_days(df: DataFrame) -> list[dt.date]:
    """Distinct `day` values of a batch: at most one per calendar day it spans."""
    return [r["day"] for r in df.select("day").distinct().collect() if r["day"] is not None]


def append_new(df: DataFrame, path: str, keys: list[str], existing, write,
               ordered_key: str | None = None) -> DataFrame:
    """Append the rows of `df` whose key is not stored yet, and return them.

    `existing` is a function returning the stored table.  With `ordered_key`, a key
    that grows with time, stored keys are read only between its smallest and largest
    value in the batch: files hold few batches, so Parquet statistics skip the
    others, and it does not matter under which day a record was stored.  Without it, keys are read from the day
    partitions that the batch touches, as such a key always maps to the same day.
    """
    if existing is None or not path_exists(df.sparkSession, path):
        fresh = df
    elif ordered_key:
        low, high = df.agg(F.min(ordered_key), F.max(ordered_key)).first()
        stored = existing().filter(F.col(ordered_key).between(low, high)).select(*keys)
        fresh = df.join(stored, keys, "left_anti")
    elif "day" in df.columns:
        stored = existing().filter(F.col("day").isin(touched_days(df))).select("day", *keys)
        fresh = df.join(stored, ["day", *keys], "left_anti")
    else:
        fresh = df.join(existing().select(*keys), keys, "left_anti")
    write(fresh, path)
    return fresh
