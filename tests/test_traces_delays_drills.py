"""Traces, spread of incidents, delivery delays and the fault drill on small made-up rows."""

import json
import math
import random

import pytest

from logpulse.operators import drill, evaluate, search
from logpulse.sources.schemas import ANOMALY_SCHEMA, INCIDENT_SCHEMA, LOG_SCHEMA
from tests.helpers import utc


def test_a_trace_lists_services_in_order_and_its_first_error(spark):
    def row(second, level, service, message, trace="t"):
        return utc(2026, 6, 1, 23, 59, second), level, service, "h", "p", message, trace, "u"

    late = (utc(2026, 6, 2), "INFO", "web", "h", "p", "done", "t", "u")
    rows = [late, row(9, "ERROR", "db", "b"), row(9, "ERROR", "db", "a"), row(9, "ERROR", "db", "a"), row(9, "ERROR", "mail", "A"),
            row(1, "INFO", "web", "x"), row(5, "error", "Zoo", "no error"), row(0, "INFO", "one", "x", "T "),
            row(0, "ERROR", "none", "x", ""), row(0, "ERROR", "none", "x", None)]
    found = {r["trace_id"]: r for r in search.correlate_traces(spark.createDataFrame(rows, LOG_SCHEMA)).collect()}
    assert set(found) == {"t", "T "}
    trace = found["t"]
    assert (trace["logs"], trace["errors"]) == (6, 3)
    assert trace["services"] == ["web", "Zoo", "db", "mail"]
    assert (trace["first_error_service"], trace["first_error_message"]) == ("db", "a")
    assert (trace["ended_at"] - trace["started_at"]).total_seconds() == 59
    assert found["T "]["first_error_at"] is None and found["T "]["services"] == ["one"]


def test_incident_spread_orders_services_and_marks_earlier_trouble(spark):
    # Window from 12:00:00 to 12:10:00.5; the span before it begins at 11:50:00.
    start = utc(2026, 6, 1, 12, 0, 0, 500000)
    incidents = spark.createDataFrame([(1, "s", "db", "d", start, 10, 60), (2, "s", "db", "d", utc(2026, 6, 9), 10, 60)],
                                      INCIDENT_SCHEMA)

    def alert(service, minute, second=0, hour=12, confidence=50.0):
        return utc(2026, 6, 1, hour, minute, second), service, confidence, -0.05, 1, 1, 1, 1.0, 1

    rows = [alert("db", 3), alert("db", 3), alert("db", 4, confidence=70.0), alert("web", 0), alert("web", 50, hour=11),
            alert("api", 3), alert("api", 49, 59, hour=11), alert("old", 55, hour=11), alert("after", 10, 1)]
    found = evaluate.incident_spread(incidents, spark.createDataFrame(rows, ANOMALY_SCHEMA)).orderBy("position").collect()
    assert [(r["incident_id"], r["position"], r["service"], r["is_target"], r["detections"], r["max_confidence"],
             r["already_alerting"]) for r in found] == [
        (1, 1, "web", False, 1, 50.0, True), (1, 2, "api", False, 1, 50.0, False), (1, 3, "db", True, 2, 70.0, False)]
