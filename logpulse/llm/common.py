"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.session import scratch_path, ship_package, table_path

#: Words are runs of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


#: Lets Spark delete the shuffle files of a job when it ends, not when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settle(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write `df` to the shared scratch folder, with options for Parquet, and read it back.

    The result no longer depends on any executor, nor on shuffle files, which go at once.
    Spark knows its size, so a later join broadcasts it only below
    spark.sql.autoBroadcastJoinThreshold and can split skewed keys otherwise.
    """
    path, conf = scratch_path(df.sparkSession, name), df.sparkSession.conf
    usual = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.options(**options).parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, usual)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def python_ready(spark: SparkSession) -> None:
    """Let executors import this package, and bound the bytes of an Arrow batch."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
