"""Versioned model and history tables.

Models: one row per forest in `<root>/models/version=<v>/`; history:
vectors in `<root>/history/version=<v>/`.  Keys are columns (service, hour with
-1 for global models), never parsed from file names.  Loading takes, per key,
the newest version whose node arrays are complete; a partially written or
truncated version is skipped and the previous one stays in force.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from logpulse.operators.forest import MODEL_SCHEMA, model_complete

VERSIONED_MODELS = StructType(list(MODEL_SCHEMA.fields) + [StructField("version", LongType())])


def new_version() -> int:
    """A version number that grows with time (milliseconds since the epoch)."""
    return int(time.time() * 1000)


def save_models(models: DataFrame, root: str, version: int) -> None:
    (models.withColumn("version", F.lit(version).cast("bigint"))
     .write.mode("append").partitionBy("version").parquet(f"{root}/models"))


def save_history(history: DataFrame, root: str, version: int) -> None:
    (history.withColumn("version", F.lit(version).cast("bigint"))
     .write.mode("append").partitionBy("version").parquet(f"{root}/history"))


def load_models(spark: SparkSession, root: str) -> DataFrame:
    """Model rows of the newest complete version of every (service, hour)."""
    models = (spark.read.schema(VERSIONED_MODELS).option("basePath", f"{root}/models").parquet(f"{root}/models"))
    complete = models.filter(model_complete(models))
    newest = Window.partitionBy("service", "hour")
    return (complete.withColumn("__latest", F.max("version").over(newest))
            .filter(F.col("version") == F.col("__latest")).drop("__latest"))


def load_history(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """History rows of the newest version per service."""
    full = StructType(list(schema.fields) + [StructField("version", LongType())])
    hist = (spark.read.schema(full).option("basePath", f"{root}/history").parquet(f"{root}/history"))
    latest = hist.groupBy("service").agg(F.max("version").alias("version"))
    return hist.join(latest, ["service", "version"], "left_semi")
