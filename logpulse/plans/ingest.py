"""Ingestion jobs over a folder of tables, with their default parameters.

Jobs that store data write into fresh folders under the session's checkpoint
folder and return what they stored, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from logpulse.operators import ingest
from logpulse.plans import collector, day_tables, processor, storage
from logpulse.session import prepare, scratch_path
from logpulse.sources.schemas import ANOMALY_COLUMNS, ANOMALY_SCHEMA, ENVELOPE_SCHEMA, LOG_COLUMNS, LOG_SCHEMA
from logpulse.sources.tables import read_anomalies, read_entries, read_envelopes as read_landing
from logpulse.sources.tables import read_logs

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 7, 1, tzinfo=UTC)
RETENTION_AS_OF = dt.datetime(2026, 7, 15, tzinfo=UTC)


def read_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing stream as stored, with a declared schema and nothing parsed."""
    return read_landing(prepare(spark), tables_dir)


READ_ENVELOPES_SQL = "SELECT stream_id, value, delivered_at FROM log_envelopes"


def validate_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every client post marked valid or rejected with a reason; rejected ones are quarantined."""
    entries = read_entries(prepare(spark), tables_dir)
    collector.write_quarantine(collector.quarantine_records(ingest.check_entries(entries)), scratch_path(spark, "quarantine"))
    return ingest.validate_entries(entries)


def enrich_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid posts as envelopes: level upper-cased, arrival time, collector host and env."""
    return ingest.enrich_entries(ingest.check_entries(read_entries(prepare(spark), tables_dir)))


def encode_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid posts encoded as landing-stream JSON records, appended to the landing folder."""
    landing = scratch_path(spark, "landing")
    collector.write_landing(collector.landing_records(ingest.check_entries(read_entries(prepare(spark), tables_dir))), landing)
    return collector.read_landing(spark, landing).select("request_id", "value")


def entry_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts that fail validation, with body and reason."""
    return ingest.entry_rejects(read_entries(prepare(spark), tables_dir))


def parse_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing records decoded into fields; non-objects are flagged with ok false and go to a rejects table."""
    landing = read_landing(prepare(spark), tables_dir)
    ingest.envelope_rejects(landing).write.parquet(scratch_path(spark, "envelope-rejects"))
    return ingest.parse_envelopes(landing)


def normalize_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record timestamps as UTC instants cut to milliseconds, 2026-07-01 when unreadable."""
    return ingest.normalize_timestamps(ingest.decode_envelopes(read_landing(prepare(spark), tables_dir)),
                                       AS_OF)


def normalize_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded records shaped into the stored log columns with null defaults."""
    return ingest.normalize_logs(ingest.decode_envelopes(read_landing(prepare(spark), tables_dir)), AS_OF)


def envelope_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing records that are not JSON objects, one per stream_id."""
    return ingest.envelope_rejects(read_landing(prepare(spark), tables_dir))


def delivery_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service: the delay from event to delivery, to set how long streams wait for late rows."""
    return ingest.delivery_delays(read_landing(prepare(spark), tables_dir))


def write_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store log_lines as a day-partitioned table and read it back."""
    path = scratch_path(spark, "write-logs")
    storage.write_log_table(read_logs(spark, tables_dir), path)
    return storage.read_log_table(spark, path).select(*LOG_COLUMNS, "day")


WRITE_LOGS_SQL = "SELECT *, CAST(timestamp AS DATE) AS day FROM log_lines"


def write_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store anomaly_alerts as a day-partitioned table and read it back."""
    path = scratch_path(spark, "write-anomalies")
    storage.write_anomaly_table(read_anomalies(spark, tables_dir), path)
    return storage.read_anomaly_table(spark, path).select(*ANOMALY_COLUMNS, "day")


WRITE_ANOMALIES_SQL = "SELECT *, CAST(detected_at AS DATE) AS day FROM anomaly_alerts"


def _day_table(rows: DataFrame, schema: StructType, time_column: str = "timestamp") -> tuple[str, str]:
    """Store rows as a new table of the catalog; returns its name and folder."""
    spark = prepare(rows.sparkSession)
    path = scratch_path(spark, "day-table")
    name = "day_table_" + path.rpartition("-")[2]
    day_tables.create_table(spark, name, path, schema)
    day_tables.append_rows(rows, name, time_column)
    return name, path


def trace_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row of user_1012, from the days that the table's index names."""
    name, _ = _day_table(read_logs(spark, tables_dir), LOG_SCHEMA)
    return day_tables.lookup(spark, name, user_id="user_1012").drop("day")


TRACE_LOOKUP_SQL = "SELECT * FROM log_lines WHERE user_id = 'user_1012'"


def erase_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log table without the rows of two users; their landing records are removed, too."""
    users = ["user_7", "user_1012"]
    name, path = _day_table(read_logs(spark, tables_dir), LOG_SCHEMA)
    landing = read_landing(spark, tables_dir)
    records, landing_path = _day_table(landing.withColumn("service", F.lit("")), StructType(
        [*ENVELOPE_SCHEMA.fields, StructField("service", StringType())]), "delivered_at")
    sent_by = F.from_json("value", "user_id string")["user_id"]
    day_tables.remove_rows(spark, records, landing_path, sent_by.isin(users))
    day_tables.erase_users(spark, name, path, users)
    return spark.table(name)


ERASE_USERS_SQL = """
SELECT *, CAST(timestamp AS DATE) AS day FROM log_lines
WHERE user_id IS NULL OR user_id NOT IN ('user_7', 'user_1012')
"""


def expire_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store log_lines, apply 30-day retention at 2026-07-15 and read the table back."""
    name, path = _day_table(read_logs(spark, tables_dir), LOG_SCHEMA)
    day_tables.expire(spark, name, path, "timestamp", RETENTION_AS_OF)
    return spark.table(name)


EXPIRE_LOGS_SQL = """
SELECT *, CAST(timestamp AS DATE) AS day FROM log_lines
WHERE date_trunc('second', timestamp) + INTERVAL 30 DAY > TIMESTAMPTZ '2026-07-15 00:00:00+00'
"""


def remove_replayed_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store log_lines, keep each of its rows once and read the repaired table back."""
    copies = StructField("copies", LongType())
    name, path = _day_table(read_logs(spark, tables_dir).withColumn("copies", F.lit(None).cast("long")),
                            StructType([*LOG_SCHEMA.fields, copies]))
    day_tables.remove_replays(spark, name, path)
    return spark.table(name).select(*LOG_COLUMNS, "day", F.coalesce("copies", F.lit(1).cast("long")).alias("copies"))


REMOVE_REPLAYED_LOGS_SQL = """
SELECT *, CAST(timestamp AS DATE) AS day, count(*) AS copies FROM log_lines GROUP BY ALL
"""


def expire_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store anomaly_alerts, apply 30-day retention at 2026-07-15 and read it back."""
    name, path = _day_table(read_anomalies(spark, tables_dir), ANOMALY_SCHEMA, "detected_at")
    day_tables.expire(spark, name, path, "detected_at", RETENTION_AS_OF)
    return spark.table(name)


EXPIRE_ANOMALIES_SQL = """
SELECT *, CAST(detected_at AS DATE) AS day FROM anomaly_alerts
WHERE date_trunc('second', detected_at) + INTERVAL 30 DAY > TIMESTAMPTZ '2026-07-15 00:00:00+00'
"""


def collect_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the collector over log_entries and return the landing records it wrote."""
    landing = scratch_path(spark, "landing")
    quarantine = scratch_path(spark, "quarantine")
    collector.collect_entries(read_entries(prepare(spark), tables_dir), landing, quarantine)
    return collector.read_landing(spark, landing).select("request_id", "value")


def ingest_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the processor over log_envelopes (fallback time 2026-07-01); return the log table."""
    logs = scratch_path(spark, "ingested-logs")
    rejects = scratch_path(spark, "envelope-rejects")
    processor.ingest_envelopes(read_landing(prepare(spark), tables_dir), logs, rejects, AS_OF)
    return processor.read_stream_logs(spark, logs)


def ingest_entries_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client posts straight into the log table; returns the table read back."""
    logs = scratch_path(spark, "entry-logs")
    quarantine = scratch_path(spark, "entry-quarantine")
    collector.entries_to_log_table(read_entries(prepare(spark), tables_dir), logs, quarantine)
    table = storage.read_log_table(spark, logs, collector.ENTRY_LOG_SCHEMA)
    return table.select("request_id", *LOG_COLUMNS, "day")


