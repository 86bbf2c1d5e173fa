"""Collector job: validate raw client posts, enrich the valid ones, append them
to the landing folder as JSON lines and quarantine the rest.

Both outputs are partitioned by the UTC day a post was received and keyed by
request_id; a rerun appends only request_ids not stored yet, so no record is
written twice.  Every request lands in exactly one of the two outputs.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from logpulse.operators import ingest
from logpulse.plans.storage import LOG_WRITE_OPTIONS, append_new, read_log_table, write_day_table
from logpulse.session import prepare
from logpulse.sources.schemas import LOG_SCHEMA

LANDING_SCHEMA = "request_id BIGINT, value STRING, day DATE"
QUARANTINE_SCHEMA = ("request_id BIGINT, received_at TIMESTAMP, collector_host STRING, "
                     "body STRING, reason STRING, day DATE")
ENTRY_LOG_SCHEMA = StructType([StructField("request_id", LongType())] + list(LOG_SCHEMA.fields))


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LANDING_SCHEMA).option("basePath", path).json(path)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).option("basePath", path).parquet(path)


def write_landing(df: DataFrame, path: str) -> None:
    df.write.mode("append").partitionBy("day").json(path)


def write_quarantine(df: DataFrame, path: str) -> None:
    df.write.mode("append").partitionBy("day").parquet(path)


def landing_records(checked: DataFrame) -> DataFrame:
    """(request_id, value, day) of the valid posts, value being the envelope JSON."""
    enriched = ingest.enrich_entries(checked).withColumn("day", F.to_date("timestamp"))
    return ingest.encode_envelopes(enriched, "day")


def quarantine_records(checked: DataFrame) -> DataFrame:
    return (checked.filter(~F.col("valid"))
            .select("request_id", "received_at", "collector_host", "body",
                    F.col("reject_reason").alias("reason"), F.to_date("received_at").alias("day")))


def collect_entries(entries: DataFrame, landing_path: str, quarantine_path: str) -> None:
    """Validate, enrich and land `entries`; quarantine the invalid ones."""
    spark = prepare(entries.sparkSession)
    checked = ingest.check_entries(entries).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        append_new(landing_records(checked), landing_path, ["request_id"],
                   lambda: read_landing(spark, landing_path), write_landing)
        append_new(quarantine_records(checked), quarantine_path, ["request_id"],
                   lambda: read_quarantine(spark, quarantine_path), write_quarantine)
    finally:
        checked.unpersist()


def _write_entry_logs(df: DataFrame, path: str) -> None:
    write_day_table(df.drop("day"), path, "timestamp", ["service", "level", "timestamp"],
                    LOG_WRITE_OPTIONS)


def entries_to_log_table(entries: DataFrame, log_path: str, quarantine_path: str) -> None:
    """Collector and processor in one job: valid posts straight into the log table."""
    spark = prepare(entries.sparkSession)
    checked = ingest.check_entries(entries).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = ingest.entries_to_logs(checked).withColumn("day", F.to_date("timestamp"))
        append_new(rows, log_path, ["request_id"],
                   lambda: read_log_table(spark, log_path, ENTRY_LOG_SCHEMA), _write_entry_logs)
        append_new(quarantine_records(checked), quarantine_path, ["request_id"],
                   lambda: read_quarantine(spark, quarantine_path), write_quarantine)
    finally:
        checked.unpersist()
