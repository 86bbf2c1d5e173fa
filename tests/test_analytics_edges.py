"""Hand-built rows for search, metrics, features, scoring and evaluation rules.

The log rows, detections and incidents below are made up for these tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logpulse.operators import evaluate, features, history, metrics, search
from logpulse.sources.schemas import ANOMALY_SCHEMA, INCIDENT_SCHEMA, LOG_SCHEMA
from tests.helpers import utc

T0 = utc(2026, 6, 1, 12)


def logs(spark, rows):
    """rows: (seconds after T0, level, service, host, message)."""
    data = [(T0 + dt.timedelta(seconds=s), lvl, svc, host, "prod", msg, "", "")
            for s, lvl, svc, host, msg in rows]
    return spark.createDataFrame(data, LOG_SCHEMA)


def test_time_range_keeps_both_bounds(spark):
    df = logs(spark, [(0, "INFO", "a", "h", "m"), (60, "INFO", "a", "h", "m"),
                      (61, "INFO", "a", "h", "m"), (-1, "INFO", "a", "h", "m")])
    got = search.time_range(df, T0, T0 + dt.timedelta(seconds=60))
    assert got.count() == 2
    assert search.time_range(df, T0).count() == 3


def test_time_range_prunes_day_partitions(spark, scratch):
    from logpulse.plans.storage import read_log_table, write_log_table
    path = scratch("pruned")
    write_log_table(logs(spark, [(0, "INFO", "a", "h", "m"), (86400 * 3, "INFO", "a", "h", "m")]), path)
    plan = search.time_range(read_log_table(spark, path), T0, T0 + dt.timedelta(hours=1)) \
        ._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    assert "2026-06-01" in plan or "20605" in plan


def test_filters_and_literal_search(spark):
    df = logs(spark, [(0, "ERROR", "api", "h", "50% OFF today"), (1, "error", "api", "h", "abc"),
                      (2, "ERROR ", "api", "h", "x"), (3, "ERROR", "Api", "h", "y"),
                      (4, "ERROR", "api", "h", "ΣΊΣΥΦΟΣ timeout")])
    assert search.filter_logs(df, "api", "error").count() == 2
    assert search.filter_logs(df, "", "").count() == 5
    assert search.search_messages(df, "0% o").count() == 1
    assert search.search_messages(df, "a_c").count() == 0
    assert search.search_messages(df, "σίσυφος").count() == 1
    assert search.search_messages(df, "").count() == 5


def test_search_logs_limits(spark):
    df = logs(spark, [(i, "INFO", "a", "h", f"m{i}") for i in range(5)])
    got = search.search_logs(df, start=T0, limit=3)
    assert [r["rank"] for r in got.orderBy("rank").collect()] == [1, 2, 3]
    assert got.orderBy("rank").first()["message"] == "m4"
    with pytest.raises(ValueError):
        search.search_logs(df, start=T0, limit=-1)
    with pytest.raises(ValueError):
        search.search_logs(df, start=T0, limit=1001)


def anomalies(spark, rows):
    """rows: (seconds after T0, service, confidence, total_logs, error_ratio)."""
    data = [(T0 + dt.timedelta(seconds=s), svc, conf, -0.05, 1, 0, total, ratio, 1)
            for s, svc, conf, total, ratio in rows]
    return spark.createDataFrame(data, ANOMALY_SCHEMA)


def test_incident_classes(spark):
    cases = [(51, 0.09, "volume_storm"), (50, 0.09, "anomaly"), (10, 0.41, "error_spike"),
             (10, 0.4, "high_error_ratio"), (20, 0.15, "anomaly"), (0, 0.0, "silence"),
             (10, 0.4000000059604645, "error_spike")]
    df = anomalies(spark, [(i, "s", 50.0, t, r) for i, (t, r, _) in enumerate(cases)])
    got = {r["detected_at"]: r["incident_type"] for r in search.classify_incidents(df).collect()}
    assert [got[k] for k in sorted(got)] == [c[2] for c in cases]


def test_bands_put_cut_points_high(spark):
    df = anomalies(spark, [(0, "s", 75.0, 1, 0.4), (1, "s", 40.0, 1, 0.75), (2, "s", 39.9, 1, 0.0)])
    got = sorted((r["confidence_band"], r["error_band"]) for r in search.severity_bands(df).collect())
    assert got == [("high", "medium"), ("low", "low"), ("medium", "high")]


def test_anomaly_overview_is_unweighted(spark):
    rows = [(0, "a", 100.0, 1, 0.0)] + [(3600 * 2 + i, "b", 30.0, 1, 0.0) for i in range(9)]
    stats = metrics.hourly_anomaly_stats(anomalies(spark, rows), T0 + dt.timedelta(hours=5), 24)
    out = metrics.anomaly_overview(stats).collect()[0]
    assert (out["total_anomalies"], out["avg_confidence"]) == (10, 65.0)
    empty = metrics.anomaly_overview(stats.limit(0)).collect()[0]
    assert (empty["total_anomalies"], empty["avg_confidence"]) == (0, 0.0)


def test_level_pivot_zero_fills_and_keeps_odd_hours(spark):
    df = logs(spark, [(0, "ERROR", "a", "h", "m"), (1, "INFO", "a", "h", "m"),
                      (3600, "CRITICAL", "a", "h", "m")])
    counts = metrics.level_counts(df)
    rows = metrics.level_pivot(counts).collect()
    assert [(r["error_count"], r["warn_count"], r["info_count"], r["debug_count"]) for r in rows] \
        == [(0, 0, 0, 0), (1, 0, 1, 0)]


def test_service_health_includes_silent(spark):
    df = logs(spark, [(0, "INFO", "a", "h", "m"), (-3600, "INFO", "b", "h", "m")])
    got = {r["service"]: r["is_up"] for r in
           metrics.service_health(df, T0 + dt.timedelta(minutes=1), 5, True).collect()}
    assert got == {"a": 1, "b": 0}
    assert metrics.service_health(df, T0 + dt.timedelta(minutes=1), 5).count() == 1


def test_trailing_features_window_is_half_open(spark):
    df = logs(spark, [(-60, "ERROR", "a", "h1", "m"), (-1, "WARN", "a", "h2", "m"),
                      (0, "ERROR", "a", "h", "m"), (-61, "ERROR", "a", "h", "m")])
    row = features.trailing_features(df, T0).collect()[0]
    assert (row["error_count"], row["warn_count"], row["total_logs"], row["unique_hosts"]) == (1, 1, 2, 2)


def vectors(spark, counts, service="s"):
    rows = [(service, T0 + dt.timedelta(minutes=i), T0 + dt.timedelta(minutes=i + 1), 12,
             c, 0, 10, c / 10, 1, c, 0.5) for i, c in enumerate(counts)]
    return spark.createDataFrame(rows, "service string, window_start timestamp, window_end timestamp,"
                                 " hour int, error_count bigint, warn_count bigint, total_logs bigint,"
                                 " error_ratio double, unique_hosts bigint, error_burst bigint,"
                                 " message_entropy double")


def test_history_caps_and_retrain_points(spark):
    v = vectors(spark, list(range(130)))
    rolling = history.rolling_history(v, 100)
    assert rolling.count() == 100 and rolling.agg(F.min("window_end")).first()[0] \
        == (T0 + dt.timedelta(minutes=31)).replace(tzinfo=None)
    pts = {r["n"]: r for r in history.retrain_points(v).collect()}
    assert pts[19]["global_version"] == 0 and pts[20]["global_version"] == 1
    assert pts[20]["global_retrain"] and not pts[21]["global_retrain"] and pts[60]["global_retrain"]
    assert pts[60]["global_version"] == 2 and pts[120]["seasonal_retrain"]


def test_scorecard_counts_distinct_confidences(spark):
    incidents = spark.createDataFrame(
        [(1, "spike", "a", None, T0, 12, 12), (2, "silence", "b", "quiet", T0, 12, 12),
         (3, "spike", "a", "copy", T0, 12, 12)], INCIDENT_SCHEMA)
    det = anomalies(spark, [(13, "a", 50.0, 1, 0.0), (20, "a", 50.0, 1, 0.0),
                            (30, "a", 100.0, 1, 0.0), (-5, "a", 99.0, 1, 0.0),
                            (145, "a", 99.0, 1, 0.0)])
    card = {r["incident_id"]: r for r in
            evaluate.incident_scorecard(evaluate.match_detections(incidents, det, keep_all=True)).collect()}
    hit = card[1]
    assert (hit["detected"], hit["cycles_to_detect"], hit["detection_count"],
            hit["avg_confidence"], hit["max_confidence"]) == (True, 2, 2, 75.0, 100.0)
    miss = card[2]
    assert (miss["detected"], miss["cycles_to_detect"], miss["detection_count"],
            miss["avg_confidence"], miss["max_confidence"]) == (False, None, 0, 0.0, 0.0)
    assert card[3]["detected"]
    summary = evaluate.detection_summary(spark.createDataFrame(list(card.values()))).collect()[0]
    assert (summary["total_scenarios"], summary["passed"], summary["missed"],
            summary["detection_rate"]) == (3, 2, 1, 66.7)


def test_confidence_needs_a_score(spark):
    from logpulse.functions.columns import confidence

    rows = spark.createDataFrame([(-0.05,), (-0.3,), (None,)], "raw_score double")
    assert [r[0] for r in rows.select(confidence(F.col("raw_score"))).collect()] == [50.0, 100.0, None]


def test_a_pause_over_the_gap_starts_a_new_episode(spark):
    start = utc(2026, 6, 10, 23, 58)
    seconds = [0, 300, 300, 600.000001, 900.000001, 5000]
    rows = [(start + dt.timedelta(seconds=s), "a", 30.0 + i, -0.1, i, 0, 9, 0.1, 1) for i, s in enumerate(seconds)]
    rows += [rows[0], (start, "A", 90.0, -0.2, 1, 0, 9, 0.5, 1)]
    found = search.alert_episodes(spark.createDataFrame(rows, ANOMALY_SCHEMA)).orderBy("service", "started_at").collect()
    after = [(r["service"], (r["ended_at"] - r["started_at"]).total_seconds(), r["detections"], r["max_confidence"]) for r in found]
    assert after == [("A", 0, 1, 90), ("a", 300, 3, 32), ("a", 300, 2, 34), ("a", 0, 1, 35)]
