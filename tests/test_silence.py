"""Silent services: runs by hand, and scores by models fitted over explicit zero vectors.

The log rows are made up for these tests.
"""

import datetime as dt
import random

import pytest

from logpulse.operators import features, search, silence
from logpulse.plans import storage
from logpulse.sources.schemas import LOG_SCHEMA
from tests.helpers import utc

T0 = utc(2026, 6, 10, 12)


def at(minute):
    return T0 + dt.timedelta(minutes=minute)


def vectors_of(spark, services, most_rows=1):
    """Minute vectors of services that log up to `most_rows` rows in each of their minutes."""
    rng = random.Random(1)
    rows = [(at(m), rng.choice(["INFO", "INFO", "WARN", "ERROR"]), name, f"h{i % 4}", "p", f"ok {i % 7}", None, None)
            for name, minutes in services.items() for m in minutes for i in range(rng.randint(most_rows // 2 + 1, most_rows) or 1)]
    return features.feature_vectors(spark.createDataFrame(rows, LOG_SCHEMA)).checkpoint()


def test_runs_by_hand(spark):
    vectors = vectors_of(spark, {"steady": range(40), "pause": [0, 6, 11, 39], "gone": [3, 4], "late": [38]})
    found = {(r["service"], r["silent_from"]): r for r in silence.detect_silence(vectors).collect()}
    rows = {key: (r["silent_until"], r["minutes"], r["ongoing"], r["raw_score"] is None) for key, r in found.items()}
    expected = {("pause", 1): (6, 5, False, True), ("pause", 12): (39, 27, False, True), ("gone", 5): (40, 35, True, True)}
    assert rows == {(name, at(m).replace(tzinfo=None)): (at(until).replace(tzinfo=None), *rest)
                    for (name, m), (until, *rest) in expected.items()}
    assert not any(r["is_alert"] for r in found.values())
    assert all((r["confidence"] is None) == (r["raw_score"] is None) for r in found.values())


def test_an_unusual_silence_alerts_and_a_usual_one_does_not(spark, scratch):
    vectors = vectors_of(spark, {"steady": [*range(300), *range(330, 400)], "rare": range(0, 400, 12)}, 30)
    found = silence.detect_silence(vectors).checkpoint()
    alerts = found.where("is_alert")
    assert [(r["service"], r["minutes"]) for r in alerts.collect()] == [("steady", 30)]
    storage.write_anomaly_table(silence.silence_alerts(found), scratch("alerts"))
    stored = search.classify_incidents(silence.silence_alerts(found)).collect()
    assert [(r["detected_at"], r["incident_type"]) for r in stored] == [(at(305).replace(tzinfo=None), "silence")]


def test_no_vectors_give_no_runs(spark):
    assert silence.detect_silence(vectors_of(spark, {"a": [1]}).limit(0)).count() == 0
