"""Stored tables, retention, idempotent loads and streaming restarts.

The log rows and landing records below are made up for these tests.
"""

import datetime as dt
import json

import pandas as pd
from pyspark.sql import functions as F

from logpulse.plans import collector, processor, storage
from logpulse.sources.schemas import ENTRY_SCHEMA, ENVELOPE_SCHEMA, LOG_SCHEMA
from tests.helpers import utc

T0 = utc(2026, 6, 10, 12)
AS_OF = utc(2026, 7, 1)


def logs(spark, seconds):
    rows = [(T0 + dt.timedelta(seconds=s), "INFO", "a", "h", "p", f"m{s}", None if s % 2 else "t", "")
            for s in seconds]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_append_twice_doubles_rows_and_keeps_values(spark, scratch):
    path = scratch("logs")
    df = logs(spark, [0, 1, 86400])
    storage.write_log_table(df, path)
    storage.write_log_table(df, path)
    back = storage.read_log_table(spark, path)
    assert back.count() == 6
    assert back.filter(F.col("trace_id").isNull()).count() == 2
    assert sorted(r["day"].isoformat() for r in back.select("day").distinct().collect()) == \
        ["2026-06-10", "2026-06-11"]


def envelopes(spark, ids, delivered=T0):
    rows = []
    for i in ids:
        value = "{oops" if i == 3 else json.dumps(
            {"timestamp": "2026-06-10T12:00:00Z", "level": "INFO", "service": "a",
             "message": f"m{i}"})
        rows.append((f"{i}-0", value, delivered))
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_processor_loads_each_stream_id_once(spark, scratch):
    log_path, rejects = scratch("ingest-logs"), scratch("ingest-rejects")
    processor.ingest_envelopes(envelopes(spark, [1, 2, 2, 3]), log_path, rejects, AS_OF)
    processor.ingest_envelopes(envelopes(spark, [2, 3, 4]), log_path, rejects, AS_OF)
    loaded = processor.read_stream_logs(spark, log_path)
    assert sorted(r["stream_id"] for r in loaded.collect()) == ["1-0", "2-0", "4-0"]
    assert processor.read_rejects(spark, rejects).count() == 1


def test_collector_rerun_writes_nothing_twice(spark, scratch):
    # Made-up client posts: one valid, one invalid.
    posts = spark.createDataFrame(
        [(1, T0, "c1", None, '{"level": "x", "service": "s", "message": "m"}'),
         (2, T0, "c1", "prod", '{"level": 1}')], ENTRY_SCHEMA)
    landing, quarantine = scratch("landing"), scratch("quarantine")
    collector.collect_entries(posts, landing, quarantine)
    collector.collect_entries(posts, landing, quarantine)
    assert [r["request_id"] for r in collector.read_landing(spark, landing).collect()] == [1]
    assert [r["request_id"] for r in collector.read_quarantine(spark, quarantine).collect()] == [2]


def minute_logs(spark, service, minutes, errors_at=()):
    """One INFO row per minute, plus ten ERROR rows in each minute of `errors_at`."""
    rows = []
    for m in minutes:
        at = T0 + dt.timedelta(minutes=m)
        rows.append((at, "INFO", service, "h", "p", f"ok {m}", None, None))
        if m in errors_at:
            rows += [(at + dt.timedelta(seconds=s), "ERROR", service, "h", "p", "boom", None, None)
                     for s in range(10)]
    return spark.createDataFrame(rows, LOG_SCHEMA)


class HeldState(dict):
    """State variables of one key, kept in memory."""

    getValueState = getMapState = lambda self, name, *schemas: self.setdefault(name, HeldState())
    exists = lambda self: "own" in self
    get = lambda self, key="own": self[key]
    update = lambda self, value: self.__setitem__("own", value)
    containsKey, getValue, updateValue = dict.__contains__, dict.__getitem__, dict.__setitem__


def test_sliding_vectors_equal_minute_vectors_where_windows_agree(spark):
    from logpulse.operators import features

    rows = minute_logs(spark, "a", range(5), errors_at={2, 3}).unionByName(minute_logs(spark, "a", range(2)))
    minutes = {tuple(r) for r in features.feature_vectors(rows).collect()}
    assert {tuple(r) for r in features.sliding_features(rows, 60, 60).collect()} == minutes
    sliding = {tuple(r) for r in features.sliding_features(rows).collect()}
    assert minutes < sliding
