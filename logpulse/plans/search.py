"""Search, listing and dashboard jobs with their default parameters.

Each function takes (spark, tables_dir).  The *_SQL constants state the same
results in SQL over the tables registered as views under their names (times
are UTC); the test suite compares each job with its SQL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from logpulse.operators import metrics, search
from logpulse.plans import storage
from logpulse.session import prepare, scratch_path
from logpulse.sources.schemas import LOG_COLUMNS
from logpulse.sources.tables import read_anomalies, read_logs

UTC = dt.timezone.utc
JUNE_10 = dt.datetime(2026, 6, 10, tzinfo=UTC)
JUNE_12 = dt.datetime(2026, 6, 12, tzinfo=UTC)
JUNE_20 = dt.datetime(2026, 6, 20, tzinfo=UTC)
JUNE_27 = dt.datetime(2026, 6, 27, tzinfo=UTC)
SPAN_START = dt.datetime(2026, 6, 1, tzinfo=UTC)
SPAN_END = dt.datetime(2026, 7, 1, tzinfo=UTC)
HEALTH_AS_OF = dt.datetime(2026, 6, 30, 12, tzinfo=UTC)


def _logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_logs(prepare(spark), tables_dir)


def time_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored logs from 2026-06-10 to 2026-06-12 inclusive; reads only those day folders.

    The day-partitioned table is written anew on every call, from the rows there are then.
    """
    path = scratch_path(spark, "log-table")
    storage.write_log_table(_logs(spark, tables_dir), path)
    return search.time_range(storage.read_log_table(spark, path), JUNE_10, JUNE_12).select(*LOG_COLUMNS)


TIME_RANGE_SQL = """
SELECT * FROM log_lines
WHERE timestamp >= TIMESTAMPTZ '2026-06-10 00:00:00+00'
  AND timestamp <= TIMESTAMPTZ '2026-06-12 00:00:00+00'
"""


def filter_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logs of service checkout-api at level ERROR (argument 'error' upper-cased)."""
    return search.filter_logs(_logs(spark, tables_dir), "checkout-api", "error").select(*LOG_COLUMNS)


FILTER_LOGS_SQL = """
SELECT * FROM log_lines WHERE service = 'checkout-api' AND level = 'ERROR'
"""


def search_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logs whose message contains 'TIMEOUT', ignoring case."""
    return search.search_messages(_logs(spark, tables_dir), "TIMEOUT").select(*LOG_COLUMNS)


SEARCH_MESSAGES_SQL = """
SELECT * FROM log_lines WHERE contains(lower(message), lower('TIMEOUT'))
"""


def search_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search 2026-06-20..06-27 for level error and text 'timeout', newest 100."""
    return search.search_logs(_logs(spark, tables_dir), start=JUNE_20, end=JUNE_27, service="",
                              level="error", search="timeout", limit=100)


SEARCH_LOGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY timestamp DESC, level, service, host, message,
                               trace_id NULLS FIRST, user_id NULLS FIRST) AS INTEGER) AS rank,
       timestamp, level, service, host, message, trace_id, user_id
FROM log_lines
WHERE timestamp >= TIMESTAMPTZ '2026-06-20 00:00:00+00'
  AND timestamp <= TIMESTAMPTZ '2026-06-27 00:00:00+00'
  AND level = 'ERROR' AND contains(lower(message), 'timeout')
QUALIFY rank <= 100
"""


def list_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct service, sorted."""
    return search.list_services(read_logs(spark, tables_dir))


LIST_SERVICES_SQL = "SELECT DISTINCT service FROM log_lines ORDER BY service"


def list_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections of the 168 hours before 2026-07-01, newest 1000."""
    prepare(spark)
    return search.list_anomalies(read_anomalies(spark, tables_dir), as_of=SPAN_END, hours=168,
                                 service="", limit=1000)


LIST_ANOMALIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY detected_at DESC, service, confidence, raw_score,
       error_count, warn_count, total_logs, error_ratio, unique_hosts) AS INTEGER) AS rank, *
FROM anomaly_alerts
WHERE detected_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 168 HOUR
QUALIFY rank <= 1000
"""


def confidence_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detection confidence per service over June 2026, oldest first."""
    prepare(spark)
    return search.confidence_series(read_anomalies(spark, tables_dir), SPAN_START, SPAN_END)


CONFIDENCE_SERIES_SQL = """
SELECT detected_at AS time, service, confidence FROM anomaly_alerts
WHERE detected_at BETWEEN TIMESTAMPTZ '2026-06-01 00:00:00+00' AND TIMESTAMPTZ '2026-07-01 00:00:00+00'
ORDER BY time
"""


def top_error_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most frequent (service, message) pairs among ERROR rows, with a count band."""
    return search.top_error_messages(read_logs(spark, tables_dir), 20)


TOP_ERROR_MESSAGES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, service, message) AS INTEGER) AS rank,
       service, message, count,
       CASE WHEN count >= 50 THEN 'high' WHEN count >= 10 THEN 'medium' ELSE 'low' END AS band
FROM (SELECT service, message, count(*) AS count FROM log_lines WHERE level = 'ERROR'
      GROUP BY service, message)
QUALIFY rank <= 20
"""


def classify_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored detection with its incident type."""
    return search.classify_incidents(read_anomalies(spark, tables_dir))


INCIDENT_TYPE_SQL = """CASE WHEN total_logs > 50 AND error_ratio < 0.1 THEN 'volume_storm'
            WHEN error_ratio > 0.4 THEN 'error_spike'
            WHEN error_ratio > 0.15 THEN 'high_error_ratio'
            WHEN total_logs = 0 THEN 'silence' ELSE 'anomaly' END"""

CLASSIFY_INCIDENTS_SQL = f"""
SELECT *, {INCIDENT_TYPE_SQL} AS incident_type FROM anomaly_alerts
"""


def incident_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest 100 detections with rounded confidence, error percentage and type."""
    return search.incident_timeline(read_anomalies(spark, tables_dir), 100)


INCIDENT_TIMELINE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY detected_at DESC, service, confidence, raw_score,
       error_count, warn_count, total_logs, error_ratio, unique_hosts) AS INTEGER) AS rank,
       detected_at, service, round_even(confidence, 1) AS confidence, error_count, warn_count,
       total_logs, round_even(error_ratio * 100, 1) AS error_pct, {INCIDENT_TYPE_SQL} AS incident_type
FROM anomaly_alerts
QUALIFY rank <= 100
"""


def severity_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confidence and error-percentage bands of every stored detection."""
    return search.severity_bands(read_anomalies(spark, tables_dir))


SEVERITY_BANDS_SQL = """
SELECT detected_at, service, confidence, error_ratio,
       CASE WHEN confidence >= 75 THEN 'high' WHEN confidence >= 40 THEN 'medium' ELSE 'low' END
         AS confidence_band,
       CASE WHEN error_ratio * 100 >= 75 THEN 'high' WHEN error_ratio * 100 >= 40 THEN 'medium'
            ELSE 'low' END AS error_band
FROM anomaly_alerts
"""


def hourly_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per hour and level over the 24 hours before 2026-07-01."""
    return metrics.hourly_level_counts(_logs(spark, tables_dir), SPAN_END, 24)


HOURLY_LEVEL_COUNTS_SQL = """
SELECT date_trunc('hour', timestamp) AS hour, level, count(*) AS count FROM log_lines
WHERE timestamp >= TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 24 HOUR
GROUP BY ALL ORDER BY hour DESC, level
"""


def level_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-filled ERROR/WARN/INFO/DEBUG counts per hour of hourly_level_counts."""
    counts = metrics.level_counts(metrics.since_hours(_logs(spark, tables_dir), "timestamp",
                                                      SPAN_END, 24))
    return metrics.level_pivot(counts)


LEVEL_PIVOT_SQL = """
SELECT date_trunc('hour', timestamp) AS hour,
       count(*) FILTER (WHERE level = 'ERROR') AS error_count,
       count(*) FILTER (WHERE level = 'WARN') AS warn_count,
       count(*) FILTER (WHERE level = 'INFO') AS info_count,
       count(*) FILTER (WHERE level = 'DEBUG') AS debug_count
FROM log_lines WHERE timestamp >= TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 24 HOUR
GROUP BY ALL ORDER BY hour DESC
"""


def volume_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per minute and service over June 2026."""
    return metrics.volume_series(_logs(spark, tables_dir), SPAN_START, SPAN_END)


VOLUME_SERIES_SQL = """
SELECT date_trunc('minute', timestamp) AS time, service, count(*) AS volume FROM log_lines
WHERE timestamp BETWEEN TIMESTAMPTZ '2026-06-01 00:00:00+00' AND TIMESTAMPTZ '2026-07-01 00:00:00+00'
GROUP BY ALL ORDER BY time, service
"""


def error_rate_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ERROR percentage per minute and service over June 2026, with its band."""
    return metrics.error_rate_series(_logs(spark, tables_dir), SPAN_START, SPAN_END)


ERROR_RATE_SERIES_SQL = """
SELECT time, service, error_rate,
       CASE WHEN error_rate >= 20 THEN 'high' WHEN error_rate >= 5 THEN 'medium' ELSE 'low' END AS band
FROM (SELECT date_trunc('minute', timestamp) AS time, service,
             round_even(count(*) FILTER (WHERE level = 'ERROR') / count(*) * 100, 2) AS error_rate
      FROM log_lines
      WHERE timestamp BETWEEN TIMESTAMPTZ '2026-06-01 00:00:00+00'
                          AND TIMESTAMPTZ '2026-07-01 00:00:00+00'
      GROUP BY ALL)
ORDER BY time, service
"""


def service_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """is_up per service for the 5 minutes up to 2026-06-30 12:00, silent services included."""
    return metrics.service_health(_logs(spark, tables_dir), HEALTH_AS_OF, 5, include_silent=True)


SERVICE_HEALTH_SQL = """
SELECT service,
       CAST(max(CASE WHEN timestamp BETWEEN TIMESTAMPTZ '2026-06-30 11:55:00+00'
                                    AND TIMESTAMPTZ '2026-06-30 12:00:00+00' THEN 1 ELSE 0 END)
            AS INTEGER) AS is_up
FROM log_lines GROUP BY service ORDER BY service
"""


def hourly_anomaly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections and mean confidence per hour and service, 168 hours before 2026-07-01."""
    return metrics.hourly_anomaly_stats(read_anomalies(spark, tables_dir), SPAN_END, 168)


HOURLY_ANOMALY_STATS_SQL = """
SELECT date_trunc('hour', detected_at) AS hour, service, count(*) AS anomaly_count,
       round_even(avg(confidence), 1) AS avg_confidence
FROM anomaly_alerts WHERE detected_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 168 HOUR
GROUP BY ALL ORDER BY hour DESC, service
"""


def anomaly_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total detections and unweighted mean of hourly mean confidences (168 hours)."""
    return metrics.anomaly_overview(hourly_anomaly_stats(spark, tables_dir))


ANOMALY_OVERVIEW_SQL = f"""
SELECT CAST(coalesce(sum(anomaly_count), 0) AS BIGINT) AS total_anomalies,
       CAST(coalesce(round(avg(avg_confidence), 0), 0) AS DOUBLE) AS avg_confidence
FROM ({HOURLY_ANOMALY_STATS_SQL.replace('ORDER BY hour DESC, service', '')})
"""


def error_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error messages without their numbers: count, first and last time, affected users."""
    return search.error_patterns(_logs(spark, tables_dir))


ERROR_PATTERNS_SQL = """
SELECT service, regexp_replace(message, '[0-9]+', '#', 'g') AS pattern, count(*) AS count,
       count(DISTINCT message) AS messages, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
       count(DISTINCT nullif(user_id, '')) AS users
FROM log_lines WHERE level = 'ERROR' GROUP BY ALL
"""


def alert_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated detections merged into one episode for each disturbance of a service."""
    return search.alert_episodes(read_anomalies(prepare(spark), tables_dir))


ALERT_EPISODES_SQL = """
WITH found AS (SELECT DISTINCT * FROM anomaly_alerts),
paused AS (
  SELECT *, coalesce(detected_at - lag(detected_at) OVER (PARTITION BY service ORDER BY detected_at)
                     > INTERVAL 5 MINUTE, true) AS starts
  FROM found),
numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY service ORDER BY detected_at) AS episode FROM paused)
SELECT service, min(detected_at) AS started_at, max(detected_at) AS ended_at, count(*) AS detections,
       max(confidence) AS max_confidence, min(raw_score) AS min_raw_score, max(error_ratio) AS max_error_ratio,
       max(error_count) AS max_error_count
FROM numbered GROUP BY service, episode
"""


def correlate_traces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trace of the stored logs: its services in order, its duration and its first error."""
    return search.correlate_traces(_logs(spark, tables_dir))


CORRELATE_TRACES_SQL = """
WITH found AS (SELECT DISTINCT * FROM log_lines WHERE trace_id <> ''),
passed AS (SELECT trace_id, service, min(timestamp) AS since FROM found GROUP BY ALL),
listed AS (SELECT trace_id, list(service ORDER BY since, service) AS services FROM passed GROUP BY trace_id),
failed AS (SELECT *, row_number() OVER (PARTITION BY trace_id ORDER BY timestamp, service, message) AS place
           FROM found WHERE level = 'ERROR')
SELECT f.trace_id, min(f.timestamp) AS started_at, max(f.timestamp) AS ended_at, count(*) AS logs,
       count(*) FILTER (WHERE f.level = 'ERROR') AS errors, any_value(services) AS services,
       any_value(e.timestamp) AS first_error_at, any_value(e.service) AS first_error_service,
       any_value(e.message) AS first_error_message
FROM found f JOIN listed USING (trace_id) LEFT JOIN failed e ON e.trace_id = f.trace_id AND place = 1
GROUP BY f.trace_id
"""
