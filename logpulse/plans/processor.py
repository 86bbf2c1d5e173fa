"""Processor job: load landing records into the day-partitioned log table.

A stream_id names one record.  Replays and copies are collapsed with one
aggregation on stream_id (partial aggregation on the map side absorbs a
stream_id repeated many times), records are decoded once, objects are
normalised into the log table and everything else goes to the rejects
table.  Both appends skip stream_ids already stored, so reruns, restarts and
late replays add nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from logpulse.operators import ingest
from logpulse.plans.storage import LOG_WRITE_OPTIONS, append_new, read_log_table, write_day_table
from logpulse.session import prepare
from logpulse.sources.schemas import LOG_SCHEMA

STREAM_LOG_SCHEMA = StructType([StructField("stream_id", StringType())] + list(LOG_SCHEMA.fields))
REJECTS_SCHEMA = "stream_id STRING, value STRING, delivered_at TIMESTAMP"
STREAM_LOG_COLUMNS = ["stream_id"] + [f.name for f in LOG_SCHEMA.fields] + ["day"]


def read_stream_logs(spark: SparkSession, path: str) -> DataFrame:
    return read_log_table(spark, path, STREAM_LOG_SCHEMA).select(*STREAM_LOG_COLUMNS)


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REJECTS_SCHEMA).parquet(path)


def first_deliveries(envelopes: DataFrame) -> DataFrame:
    """One row per stream_id with its value and earliest delivery."""
    return envelopes.groupBy("stream_id").agg(F.any_value("value").alias("value"),
                                              F.min("delivered_at").alias("delivered_at"))


def _write_logs(df: DataFrame, path: str) -> None:
    write_day_table(df.drop("day"), path, "timestamp", ["service", "level", "timestamp"],
                    LOG_WRITE_OPTIONS)


def _write_rejects(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def ingest_envelopes(envelopes: DataFrame, log_path: str, rejects_path: str,
                     as_of: dt.datetime) -> None:
    """Decode, normalise and load landing records once per stream_id."""
    spark = prepare(envelopes.sparkSession)
    decoded = ingest.decode_envelopes(first_deliveries(envelopes)).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        logs = ingest.normalize_logs(decoded, as_of).withColumn("day", F.to_date("timestamp"))
        append_new(logs, log_path, ["stream_id"], lambda: read_stream_logs(spark, log_path), _write_logs,
                   ordered_key="stream_id")
        rejects = decoded.filter(~F.col("ok")).select("stream_id", "value", "delivered_at")
        append_new(rejects, rejects_path, ["stream_id"], lambda: read_rejects(spark, rejects_path),
                   _write_rejects, ordered_key="stream_id")
    finally:
        decoded.unpersist()
