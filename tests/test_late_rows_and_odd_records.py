"""Jobs see rows that arrive later, and one malformed record never harms others."""

import datetime as dt
from logpulse.plans import ingest as ingest_jobs
from logpulse.plans import processor, search
from logpulse.sources.schemas import ENVELOPE_SCHEMA, LOG_SCHEMA
from tests.helpers import utc

T0 = utc(2026, 6, 11, 12)


def log(at, message="m"):
    return (at, "ERROR", "a", "h", "p", message, "", "user_1012")


def test_appended_rows_are_seen_by_the_same_session(spark, scratch):
    tables = scratch("growing-tables")
    for count in (1, 2):
        spark.createDataFrame([log(T0, f"timeout {count}")], LOG_SCHEMA) \
            .write.mode("append").parquet(f"{tables}/log_lines.parquet")
        for job in (search.time_range, search.search_messages, ingest_jobs.trace_lookup):
            assert job(spark, tables).count() == count


def envelopes(spark, values):
    return spark.createDataFrame([(f"{i}-0", v, T0) for i, v in enumerate(values)], ENVELOPE_SCHEMA)


def test_record_without_a_time_is_loaded_once_whatever_the_reference_time(spark, scratch):
    path, rejects = scratch("timeless-logs"), scratch("timeless-rejects")
    batch = envelopes(spark, ['{"message":"no time"}', "{oops"])
    for days in (0, 3):
        processor.ingest_envelopes(batch, path, rejects, T0 + dt.timedelta(days=days))
    assert processor.read_stream_logs(spark, path).count() == 1
    assert processor.read_rejects(spark, rejects).count() == 1
