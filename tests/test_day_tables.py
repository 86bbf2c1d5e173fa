"""Catalog tables: retention, repairs and lookups, also when a job is cut off.  All log rows are made up."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from logpulse.plans import day_tables
from logpulse.sources.schemas import LOG_SCHEMA
from tests.helpers import utc

T0 = utc(2026, 6, 10, 12)
AS_OF = T0 + dt.timedelta(days=30)


def logs(spark, hours, user="u", trace="t"):
    rows = [(T0 + dt.timedelta(hours=h), "INFO", "a", "h", "p", f"m{h}", trace, user) for h in hours]
    return spark.createDataFrame(rows, LOG_SCHEMA)


@pytest.fixture
def table(spark, scratch):
    """Make a table of log rows; gives its name and folder."""
    def make(rows, schema=LOG_SCHEMA):
        name, path = f"logs_{uuid.uuid4().hex[:8]}", scratch("day-table")
        day_tables.create_table(spark, name, path, schema)
        day_tables.append_rows(rows, name)
        return name, path

    return make


def messages(spark, name):
    return sorted(row["message"] for row in spark.table(name).collect())


def test_retention_drops_old_days_and_changes_nothing_again(spark, table):
    name, path = table(logs(spark, [-60, -30, -13, -1, 0, 1, 30]))
    done = day_tables.expire(spark, name, path, "timestamp", AS_OF)
    assert done == {"dropped": [dt.date(2026, 6, 8), dt.date(2026, 6, 9)], "rewritten": [dt.date(2026, 6, 10)]}
    assert messages(spark, name) == ["m1", "m30"]
    assert day_tables.expire(spark, name, path, "timestamp", AS_OF) == {"dropped": [], "rewritten": []}
    day_tables.append_rows(logs(spark, [2]), name)
    assert messages(spark, name) == ["m1", "m2", "m30"]


@pytest.mark.parametrize("steps", range(4))
def test_a_job_cut_off_at_any_step_leaves_whole_days(spark, table, monkeypatch, steps):
    name, path = table(logs(spark, [-40, -20, -1, 1, 24]))
    switch, left = day_tables._switch, [steps]

    def cut(*args):
        if not left[0]:
            raise RuntimeError("cut off")
        left[0] -= 1
        switch(*args)

    with monkeypatch.context() as patch:
        patch.setattr(day_tables, "_switch", cut)
        try:
            day_tables.expire(spark, name, path, "timestamp", AS_OF)
        except RuntimeError:
            pass
    # Two days are over (-40 and -20 hours); the third loses one row.
    assert messages(spark, name) == sorted(["m1", "m24", *["m-40", "m-20", "m-1"][steps:]])
    day_tables.expire(spark, name, path, "timestamp", AS_OF)
    assert messages(spark, name) == ["m1", "m24"]


def test_an_expired_day_does_not_return_with_a_later_repair(spark, table, monkeypatch):
    schema = StructType([*LOG_SCHEMA.fields, StructField("copies", LongType())])
    rows = logs(spark, [-40, -40, 1, 1, 24]).withColumn("copies", F.lit(None).cast("long"))
    name, path = table(rows, schema)
    with monkeypatch.context() as patch:
        patch.setattr(day_tables, "_switch", lambda *args: (_ for _ in ()).throw(RuntimeError("cut off")))
        with pytest.raises(RuntimeError):
            day_tables.remove_replays(spark, name, path)
    assert len(messages(spark, name)) == 5
    day_tables.expire(spark, name, path, "timestamp", AS_OF)
    assert day_tables.remove_replays(spark, name, path) == [dt.date(2026, 6, 10)]
    assert [(r["message"], r["copies"]) for r in spark.table(name).orderBy("timestamp").collect()] == [("m1", 2), ("m24", None)]
    assert day_tables.remove_replays(spark, name, path) == []


def test_a_reader_that_has_begun_keeps_the_old_day(spark, table):
    name, path = table(logs(spark, [0, 1]))
    reader = spark.table(name)
    reader._jdf.queryExecution().executedPlan()
    day_tables.remove_rows(spark, name, path, F.col("message") == "m0")
    assert len(reader.inputFiles()) > 0 and messages(spark, name) == ["m1"]


def test_a_lookup_opens_only_days_with_the_id(spark, table):
    name, path = table(logs(spark, range(0, 24 * 9, 24), user="other", trace=None).unionByName(logs(spark, [0, 49, 50], user="me")))
    found = day_tables.lookup(spark, name, user_id="me")
    assert sorted(row["message"] for row in found.collect()) == ["m0", "m49", "m50"]
    assert day_tables.days_of(spark, name, "user_id", "me") == [dt.date(2026, 6, 10), dt.date(2026, 6, 12)]
    plan = found._jdf.queryExecution().executedPlan().toString().split("PartitionFilters:")[1].split("PushedFilters:")[0]
    assert "IN (2026-06-10,2026-06-12)" in plan
    day_tables.append_rows(logs(spark, [75], user="me", trace=""), name)
    assert day_tables.lookup(spark, name, user_id="me").count() == 4
    assert day_tables.lookup(spark, name, trace_id="t", user_id="me").count() == 3
    for nothing in ({}, {"user_id": "ME"}, {"trace_id": ""}):
        assert day_tables.lookup(spark, name, **nothing).count() == 0


def test_erased_users_go_from_their_days_only(spark, table):
    name, path = table(logs(spark, [0, 1, 24], user="me").unionByName(logs(spark, [2, 48], user="you")))
    assert day_tables.erase_users(spark, name, path, ["me", "nobody"]) == [dt.date(2026, 6, 10), dt.date(2026, 6, 11)]
    assert messages(spark, name) == ["m2", "m48"]
    assert day_tables.erase_users(spark, name, path, ["nobody"]) == []
