"""Evaluation jobs: stored detections scored against known incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logpulse.operators import evaluate
from logpulse.session import prepare, scratch_path
from logpulse.sources.tables import read_anomalies, read_incidents, read_logs


def match_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each incident with the detections of its service inside its watch window."""
    prepare(spark)
    return evaluate.match_detections(read_incidents(spark, tables_dir),
                                     read_anomalies(spark, tables_dir))


MATCH_DETECTIONS_SQL = """
WITH w AS (SELECT *, date_trunc('second', scenario_start) AS ws,
                  scenario_start + to_seconds(total_cycles * cycle_seconds) AS we FROM incidents)
SELECT incident_id, scenario, target_service, scenario_start, a.detected_at, a.confidence,
       a.error_count, a.error_ratio
FROM w LEFT JOIN anomaly_alerts a
  ON a.service = w.target_service AND a.detected_at BETWEEN w.ws AND w.we
"""


def incident_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per incident: detected, cycles to detect and distinct-confidence statistics."""
    prepare(spark)
    matches = evaluate.match_detections(read_incidents(spark, tables_dir),
                                        read_anomalies(spark, tables_dir), keep_all=True)
    return evaluate.incident_scorecard(matches)


INCIDENT_SCORECARD_SQL = f"""
WITH m AS (SELECT i.*, a.detected_at, a.confidence FROM incidents i
           LEFT JOIN anomaly_alerts a ON a.service = i.target_service
            AND a.detected_at BETWEEN date_trunc('second', i.scenario_start)
                                  AND i.scenario_start + to_seconds(i.total_cycles * i.cycle_seconds))
SELECT incident_id, any_value(scenario) AS scenario, any_value(target_service) AS target_service,
       any_value(description) AS description, any_value(scenario_start) AS scenario_start,
       any_value(total_cycles) AS total_cycles, any_value(cycle_seconds) AS cycle_seconds,
       min(detected_at) IS NOT NULL AS detected,
       CAST(CASE WHEN min(detected_at) IS NULL THEN NULL ELSE
            greatest(1, ceil((epoch_us(min(detected_at)) - epoch_us(any_value(scenario_start)))
                             / 1e6 / any_value(cycle_seconds))) END AS INTEGER) AS cycles_to_detect,
       count(DISTINCT confidence) AS detection_count,
       coalesce(round_even(avg(DISTINCT confidence), 1), 0.0) AS avg_confidence,
       coalesce(round_even(max(confidence), 1), 0.0) AS max_confidence
FROM m GROUP BY incident_id
"""


def detection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents scored, detected, missed and the rate; writes the JSON report too."""
    card = incident_scorecard(spark, tables_dir).checkpoint()
    summary = evaluate.detection_summary(card)
    evaluate.write_report(card, summary, {"source": "anomaly_alerts"},
                          scratch_path(spark, "evaluation-report"))
    return summary


DETECTION_SUMMARY_SQL = f"""
SELECT count(*) AS total_scenarios, count(*) FILTER (WHERE detected) AS passed,
       count(*) FILTER (WHERE NOT detected) AS missed,
       coalesce(round_even(count(*) FILTER (WHERE detected) / count(*) * 100, 1), 0.0)
         AS detection_rate
FROM ({INCIDENT_SCORECARD_SQL})
"""


def threshold_tuning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents caught and false alarms raised at every alert threshold from 0 to 100."""
    prepare(spark)
    return evaluate.threshold_tuning(read_incidents(spark, tables_dir), read_anomalies(spark, tables_dir))


THRESHOLD_TUNING_SQL = """
WITH a AS (SELECT DISTINCT * FROM anomaly_alerts),
judged AS (
  SELECT a.*, EXISTS (SELECT 1 FROM incidents i WHERE i.target_service = a.service
                      AND a.detected_at BETWEEN date_trunc('second', i.scenario_start)
                          AND i.scenario_start + to_seconds(i.total_cycles * i.cycle_seconds)) AS hit FROM a),
best AS (
  SELECT i.incident_id, i.target_service, max(a.confidence) AS confidence
  FROM incidents i LEFT JOIN a ON i.target_service = a.service
   AND a.detected_at BETWEEN date_trunc('second', i.scenario_start)
       AND i.scenario_start + to_seconds(i.total_cycles * i.cycle_seconds) GROUP BY ALL),
grid AS (SELECT service, CAST(t AS INTEGER) AS min_confidence
         FROM (SELECT service FROM a UNION SELECT target_service FROM incidents), range(0, 101, 5) r(t))
SELECT service, min_confidence,
       (SELECT count(*) FROM judged j WHERE j.service = g.service AND j.confidence >= min_confidence) AS alerts,
       (SELECT count(*) FROM judged j WHERE j.service = g.service AND j.confidence >= min_confidence AND NOT hit)
         AS false_alarms,
       (SELECT count(*) FROM best b WHERE b.target_service = g.service) AS incidents,
       (SELECT count(*) FROM best b WHERE b.target_service = g.service AND b.confidence >= min_confidence) AS detected
FROM grid g
"""


def incident_log_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the logs of each incident's service show during the fault and before it."""
    prepare(spark)
    return evaluate.incident_log_report(read_incidents(spark, tables_dir), read_logs(spark, tables_dir))


INCIDENT_LOG_REPORT_SQL = """
WITH spans AS (SELECT *, to_seconds(total_cycles * cycle_seconds) AS lasts FROM incidents),
seen AS (
  SELECT incident_id, l.*, timestamp >= scenario_start AS during,
         timestamp >= scenario_start AND level = 'ERROR' AS fault
  FROM spans JOIN log_lines l ON service = target_service
   AND timestamp >= scenario_start - lasts AND timestamp < scenario_start + lasts),
ranked AS (
  SELECT incident_id, message, count(*) AS n,
         row_number() OVER (PARTITION BY incident_id ORDER BY count(*) DESC, message) AS place
  FROM seen WHERE fault GROUP BY incident_id, message)
SELECT i.incident_id, i.scenario, i.target_service, i.scenario_start,
       count(*) FILTER (WHERE during) AS logs, count(*) FILTER (WHERE fault) AS errors,
       count(*) FILTER (WHERE NOT during) AS baseline_logs,
       count(*) FILTER (WHERE NOT during AND level = 'ERROR') AS baseline_errors,
       min(timestamp) FILTER (WHERE fault) AS first_error_at,
       count(DISTINCT nullif(user_id, '')) FILTER (WHERE fault) AS affected_users,
       any_value(r.message) AS top_message, coalesce(any_value(n), 0) AS top_message_count
FROM incidents i LEFT JOIN seen USING (incident_id)
LEFT JOIN ranked r ON r.incident_id = i.incident_id AND place = 1 GROUP BY ALL
"""


def incident_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The services that raised alerts during each incident, in the order of their first alert."""
    prepare(spark)
    return evaluate.incident_spread(read_incidents(spark, tables_dir), read_anomalies(spark, tables_dir))


INCIDENT_SPREAD_SQL = """
WITH w AS (SELECT *, date_trunc('second', scenario_start) AS ws, to_seconds(total_cycles * cycle_seconds) AS lasts
           FROM incidents),
a AS (SELECT DISTINCT * FROM anomaly_alerts),
hit AS (SELECT incident_id, service, service = any_value(target_service) AS is_target, any_value(ws - lasts) AS earlier,
               any_value(ws) AS ws, min(detected_at) AS first_alert_at, count(*) AS detections,
               max(confidence) AS max_confidence
        FROM w JOIN a ON detected_at BETWEEN ws AND scenario_start + lasts GROUP BY incident_id, service)
SELECT incident_id, service, is_target,
       CAST(row_number() OVER (PARTITION BY incident_id ORDER BY first_alert_at, service) AS INTEGER) AS position,
       first_alert_at, detections, max_confidence,
       EXISTS (SELECT 1 FROM a WHERE a.service = hit.service AND detected_at >= earlier AND detected_at < ws)
         AS already_alerting
FROM hit
"""
