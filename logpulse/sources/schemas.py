"""Declared schemas.  Every read passes one of these; nothing is inferred."""

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Stored log table: one row per log line.
LOG_COLUMNS = ["timestamp", "level", "service", "host", "environment", "message",
               "trace_id", "user_id"]
LOG_SCHEMA = _struct(("timestamp", TimestampType()), ("level", StringType()),
                     ("service", StringType()), ("host", StringType()),
                     ("environment", StringType()), ("message", StringType()),
                     ("trace_id", StringType()), ("user_id", StringType()))

# Landing stream of enriched records as JSON text.
ENVELOPE_SCHEMA = _struct(("stream_id", StringType()), ("value", StringType()),
                          ("delivered_at", TimestampType()))

# Raw client posts as received by a collector.
ENTRY_SCHEMA = _struct(("request_id", LongType()), ("received_at", TimestampType()),
                       ("collector_host", StringType()), ("collector_env", StringType()),
                       ("body", StringType()))

# Stored detections.
ANOMALY_COLUMNS = ["detected_at", "service", "confidence", "raw_score", "error_count",
                   "warn_count", "total_logs", "error_ratio", "unique_hosts"]
ANOMALY_SCHEMA = _struct(("detected_at", TimestampType()), ("service", StringType()),
                         ("confidence", DoubleType()), ("raw_score", DoubleType()),
                         ("error_count", LongType()), ("warn_count", LongType()),
                         ("total_logs", LongType()), ("error_ratio", DoubleType()),
                         ("unique_hosts", LongType()))

# Known incidents that detections are scored against.
INCIDENT_SCHEMA = _struct(("incident_id", LongType()), ("scenario", StringType()),
                          ("target_service", StringType()), ("description", StringType()),
                          ("scenario_start", TimestampType()), ("total_cycles", IntegerType()),
                          ("cycle_seconds", IntegerType()))

# Feature vector columns, in the order the models read them.
FEATURE_COLUMNS = ["error_count", "warn_count", "total_logs", "error_ratio", "unique_hosts",
                   "error_burst", "message_entropy"]
