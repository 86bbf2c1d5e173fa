"""Log and anomaly tables in Spark's catalog whose days are replaced while others read them.

A table is partitioned by UTC day, and the catalog names the folder of each day.  To replace a day, its
new rows are written to a new folder, then the catalog is told of it in one step.  A reader sees the old day
or the new one.  A job that is cut off has replaced some days and left the others as they were; run
again, it does the rest.  Nothing is moved, and a folder that the catalog no longer names is never read again, so
the storage's lifecycle rules can delete it.

Rows must not be appended to a day at the moment it is replaced.  Retention and repairs touch days that are over.

A log table has an index: for each trace and user, the days with rows of theirs.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logpulse.functions.columns import as_timestamp
from logpulse.plans.storage import LOG_WRITE_OPTIONS, RETENTION_DAYS, retention_cutoff
from logpulse.session import prepare
from logpulse.sources.schemas import LOG_SCHEMA

#: Columns that the index of a log table covers.
INDEXED = ("trace_id", "user_id")
#: Parts of the index; a lookup reads one.
INDEX_PARTS = 64


def _columns(schema: StructType) -> str:
    return ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema.fields)


def create_table(spark: SparkSession, name: str, path: str, schema: StructType) -> None:
    """Create an empty table under `path`, with an index if it has columns for one."""
    prepare(spark)
    indexed = set(INDEXED) <= set(schema.fieldNames())
    options = ", ".join(f"'{key}' = '{value}'" for key, value in LOG_WRITE_OPTIONS.items())
    spark.sql(f"CREATE TABLE {name} ({_columns(schema)}, day DATE) USING parquet "
              f"{f'OPTIONS ({options})' if indexed else ''} PARTITIONED BY (day) LOCATION '{path}/rows'")
    if indexed:
        spark.sql(f"CREATE TABLE {name}_index (kind STRING, id STRING, day DATE, part INT) USING parquet "
                  f"PARTITIONED BY (part) LOCATION '{path}/index'")


def _part(value: Column) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(INDEX_PARTS)).cast("int")


def append_rows(rows: DataFrame, name: str, time_column: str = "timestamp") -> None:
    """Append rows to their days, clustered by service and time.

    The index comes first: an entry without rows only costs a lookup some time.
    """
    spark = prepare(rows.sparkSession)
    rows = rows.withColumn("day", F.to_date(time_column))
    if spark.catalog.tableExists(f"{name}_index"):
        ids = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("id")) for kind in INDEXED])).alias("of")
        entries = rows.select("day", ids).select("of.kind", "of.id", "day").where("id <> ''").distinct()
        entries.withColumn("part", _part(F.col("id"))).repartition("part").sortWithinPartitions("part", "id") \
            .write.insertInto(f"{name}_index")
    cluster = [c for c in ("service", "level", time_column) if c in rows.columns]
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.repartitionByRange(partitions, "day", "service", time_column).sortWithinPartitions("day", *cluster) \
        .select(*spark.table(name).columns).write.insertInto(name)


def days_of(spark: SparkSession, name: str, kind: str, value: str) -> list[dt.date]:
    """The days on which a trace or user may have rows, from the index."""
    entries = spark.table(f"{name}_index").where((F.col("part") == _part(F.lit(value))) & (F.col("kind") == kind) & (F.col("id") == value))
    return sorted(row["day"] for row in entries.select("day").distinct().collect())


def lookup(spark: SparkSession, name: str, trace_id: str = "", user_id: str = "") -> DataFrame:
    """All rows of one trace or user, read from the days that the index names.

    Ids are compared exactly.  An empty argument is not given; without any, there are no rows.
    """
    found = spark.table(name)
    given = {kind: value for kind, value in (("trace_id", trace_id), ("user_id", user_id)) if value}
    for kind, value in given.items():
        found = found.where(F.col("day").isin(days_of(spark, name, kind, value)) & (F.col(kind) == value))
    return found if given else found.where("false")


# ------------------------------------------------------------ replacing days

def _switch(spark: SparkSession, name: str, day: dt.date, folder: str | None) -> None:
    """Let the catalog name another folder for a day, or none."""
    partition = f"PARTITION (day = DATE '{day.isoformat()}')"
    spark.sql(f"ALTER TABLE {name} {f'{partition} SET LOCATION {folder!r}' if folder else f'DROP IF EXISTS {partition}'}")


def table_days(spark: SparkSession, name: str) -> list[dt.date]:
    listed = spark.sql(f"SHOW PARTITIONS {name}").collect()
    return sorted(dt.date.fromisoformat(row[0].removeprefix("day=")) for row in listed if "__HIVE" not in row[0])


def replace_days(spark: SparkSession, name: str, path: str, days: list[dt.date], rows: DataFrame) -> None:
    """Replace `days` by `rows`, which lie in these days only; a day without rows is dropped."""
    if not days:
        return
    run = f"{path}/replaced/{uuid.uuid4().hex[:12]}"
    order = [c for c in ("day", "service", "level", "timestamp", "detected_at") if c in rows.columns]
    writer = rows.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *[c for c in order if c != "level"]) \
        .sortWithinPartitions(*order).write.partitionBy("day")
    for key, value in LOG_WRITE_OPTIONS.items():
        writer = writer.option(key, value)
    writer.parquet(run)
    written = {row["day"] for row in spark.read.schema(spark.table(name).schema).parquet(run).select("day").distinct().collect()}
    for day in days:
        _switch(spark, name, day, f"{run}/day={day.isoformat()}" if day in written else None)


def remove_rows(spark: SparkSession, name: str, path: str, unwanted: Column) -> list[dt.date]:
    """Remove rows by a condition; returns the days that had some, which alone are rewritten."""
    table = spark.table(name)
    unwanted = F.coalesce(unwanted, F.lit(False))
    days = sorted(row["day"] for row in table.where(unwanted).select("day").distinct().collect())
    replace_days(spark, name, path, days, table.where(F.col("day").isin(days) & ~unwanted))
    return days


def expire(spark: SparkSession, name: str, path: str, time_column: str, as_of: dt.datetime,
           days: int = RETENTION_DAYS) -> dict[str, list[dt.date]]:
    """Apply retention: a row goes when its time, cut to the second, plus `days` is not after `as_of`.

    Days that are over by then are dropped without being read; the day that holds both kinds of rows is rewritten.
    """
    prepare(spark)
    cutoff = retention_cutoff(as_of, days)
    last_second = dt.timedelta(days=1, seconds=-1)
    over = [day for day in table_days(spark, name)
            if dt.datetime.combine(day, dt.time(), dt.timezone.utc) + last_second <= cutoff]
    for day in over:
        _switch(spark, name, day, None)
    expired = (F.col("day") == F.lit(cutoff.date())) & (F.date_trunc("second", time_column) <= as_timestamp(cutoff))
    return {"dropped": over, "rewritten": remove_rows(spark, name, path, expired)}


def remove_replays(spark: SparkSession, name: str, path: str) -> list[dt.date]:
    """Keep each row of a log table once; returns the days that had repeated rows.

    The table's column `copies` counts the rows that each one stands for; null means one.  Equal
    rows lie in one day.  A first pass counts row hashes, so whole rows are shuffled only for days that need it.
    """
    columns = LOG_SCHEMA.fieldNames()
    table = spark.table(name)
    hashes = table.groupBy("day", F.xxhash64(*columns).alias("row")).count()
    days = sorted(row["day"] for row in hashes.where("count > 1").select("day").distinct().collect())
    once = table.where(F.col("day").isin(days)).groupBy(*columns, "day").agg(
        F.sum(F.coalesce("copies", F.lit(1))).alias("copies"))
    replace_days(spark, name, path, days, once)
    return days


def erase_users(spark: SparkSession, name: str, path: str, user_ids: list[str]) -> list[dt.date]:
    """Remove all rows of some users; only days that the index names for them are searched."""
    days = sorted({day for user in user_ids for day in days_of(spark, name, "user_id", user)})
    return remove_rows(spark, name, path, F.col("day").isin(days) & F.col("user_id").isin(user_ids))
