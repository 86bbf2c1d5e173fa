"""Model training, scoring and batch detection jobs over a folder of tables.

Feature vectors are built once and cut from their lineage with a reliable
checkpoint, then feed the history caps, the contamination shares, both
forests and the scoring cogroup.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.operators import drill, features, forest, history, scoring, silence
from logpulse.operators.evaluate import (detection_summary, incident_scorecard, match_detections,
                                         write_report)
from logpulse.plans import model_store, storage
from logpulse.plans.alerts import deliver_alerts
from logpulse.session import checkpoint_root, prepare, scratch_path
from logpulse.sources.tables import read_incidents, read_logs

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 7, 1, tzinfo=UTC)
SCORE_COLUMNS = ["service", "window_end", "global_score", "seasonal_score", "global_flag",
                 "seasonal_flag"]


def minute_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute feature vectors of the whole log table, checkpointed."""
    prepare(spark)
    checkpoint_root(spark)
    return features.feature_vectors(read_logs(spark, tables_dir), 60, 10).checkpoint()


def fit_models(vectors: DataFrame, global_cap: int = history.GLOBAL_CAP,
               seasonal_cap: int = history.SEASONAL_CAP) -> DataFrame:
    """Model rows of every eligible global (hour -1) and seasonal model."""
    return forest.train_models(history.rolling_history(vectors, global_cap),
                               history.seasonal_history(vectors, seasonal_cap))


def _stored_models(spark: SparkSession, models: DataFrame, name: str) -> DataFrame:
    """Fit once (checkpoint), save as a new version, and return the fitted rows."""
    models = models.checkpoint()
    model_store.save_models(models, scratch_path(spark, name), model_store.new_version())
    return models


def train_global_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One 150-tree forest per service on its latest 1440 minute vectors."""
    vectors = minute_vectors(spark, tables_dir)
    rolling = history.rolling_history(vectors)
    trees = forest.train_forests(rolling, history.contamination(rolling), seasonal=False)
    stored = _stored_models(spark, trees, "global-models")
    return forest.model_summary(stored).drop("hour")


def train_seasonal_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One 100-tree forest per service and hour on its latest 60 vectors of that hour."""
    vectors = minute_vectors(spark, tables_dir)
    shares = history.contamination(history.rolling_history(vectors))
    trees = forest.train_forests(history.seasonal_history(vectors), shares, seasonal=True)
    return forest.model_summary(_stored_models(spark, trees, "seasonal-models"))


def bootstrap_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every eligible model from the minute vectors of the 24 hours before 2026-07-01."""
    prepare(spark)
    checkpoint_root(spark)
    vectors = features.historical_features(read_logs(prepare(spark), tables_dir), AS_OF, 24).checkpoint()
    return forest.model_summary(_stored_models(spark, fit_models(vectors), "bootstrap-models"))


def score_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Global and seasonal decision values of every minute vector that has a model."""
    vectors = minute_vectors(spark, tables_dir)
    models = _stored_models(spark, fit_models(vectors), "models")
    return forest.score_vectors(vectors, models).select(*SCORE_COLUMNS)


def detect(vectors: DataFrame, models: DataFrame) -> DataFrame:
    """Gated alerts of scored vectors (all alert columns, model_used included)."""
    scored = forest.score_vectors(vectors, models)
    return scoring.gate_alerts(scoring.ensemble_scores(scored))


def batch_detect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, score and gate every minute vector; alerts are appended to an anomaly table
    and their readable records delivered as JSON lines."""
    vectors = minute_vectors(spark, tables_dir)
    models = _stored_models(spark, fit_models(vectors), "models")
    gated = detect(vectors, models).checkpoint()
    table = scratch_path(spark, "anomalies")
    storage.write_anomaly_table(scoring.anomaly_rows(gated), table)
    deliver_alerts(scoring.alert_records(gated), scratch_path(spark, "alert-records"))
    return storage.read_anomaly_table(spark, table).select(*scoring.ANOMALY_OUTPUT)


def detect_silence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Services that stopped logging for five minutes or more; unusual silences are appended to an anomaly table."""
    found = silence.detect_silence(minute_vectors(spark, tables_dir)).checkpoint()
    storage.write_anomaly_table(silence.silence_alerts(found), scratch_path(spark, "silence-alerts"))
    return found


def fault_drill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of six kinds of outage the models of each service would catch, minute by minute."""
    vectors = minute_vectors(spark, tables_dir)
    rolling = history.rolling_history(vectors)
    models = forest.train_models(rolling, history.seasonal_history(vectors.where(F.col("hour") == drill.HOUR)))
    return drill.fault_drill(rolling, models.checkpoint())


def model_store_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save models and history in two versions and load the newest complete one per key."""
    vectors = minute_vectors(spark, tables_dir)
    root = scratch_path(spark, "model-store")
    models = fit_models(vectors).checkpoint()
    rolling = history.rolling_history(vectors)
    first = model_store.new_version()
    model_store.save_models(models, root, first)
    model_store.save_history(rolling, root, first)
    # A second version whose node arrays are cut short: loading must skip it.
    broken = models.withColumn("feature", F.slice("feature", 1, 1))
    model_store.save_models(broken, root, first + 1)
    loaded = model_store.load_models(spark, root)
    return loaded.select(*forest.MODEL_COLUMNS, "version")


def detect_and_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """batch_detect, then score its detections against the known incidents (with a report)."""
    detections = batch_detect(spark, tables_dir)
    incidents = read_incidents(spark, tables_dir)
    card = incident_scorecard(match_detections(incidents, detections, keep_all=True))
    card = card.checkpoint()
    write_report(card, detection_summary(card),
                 {"source": "batch_detect", "cycle_rule": "max(1, ceil(delay / cycle_seconds))"},
                 scratch_path(spark, "evaluation-report"))
    return card
