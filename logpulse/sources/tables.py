"""Readers for the stored tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logpulse.session import table_path
from logpulse.sources.schemas import (ANOMALY_SCHEMA, ENTRY_SCHEMA, ENVELOPE_SCHEMA,
                                      INCIDENT_SCHEMA, LOG_SCHEMA)


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, table_path(tables_dir, "log_lines"), LOG_SCHEMA)


def read_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, table_path(tables_dir, "log_envelopes"), ENVELOPE_SCHEMA)


def read_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, table_path(tables_dir, "log_entries"), ENTRY_SCHEMA)


def read_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, table_path(tables_dir, "anomaly_alerts"), ANOMALY_SCHEMA)


def read_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, table_path(tables_dir, "incidents"), INCIDENT_SCHEMA)
