"""From raw documents to packed training sequences.

STAGES are applied in order.  Each takes (spark, docs, tables_dir) and gives the
documents for the next; the last gives the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.llm.common import python_ready, read_table, settle
from logpulse.llm.lines import drop_boilerplate_lines
from logpulse.llm.mixing import mixed_documents
from logpulse.llm.overlap import one_of_each_group
from logpulse.llm.packing import default_tokenizer, pack_documents
from logpulse.llm.quality import judge_quality


def _with_length(docs: DataFrame) -> DataFrame:
    """Bring n_chars, if there is one, in line with a rewritten text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    python_ready(spark)
    return judge_quality(docs).where("kept").select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the lines that a source repeats on many documents."""
    return _with_length(drop_boilerplate_lines(docs).select("doc.*"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    python_ready(spark)
    return one_of_each_group(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and cut the sources to their target weights."""
    return _with_length(mixed_documents(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack token ids into training sequences."""
    python_ready(spark)
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents; each result is written before the next stage reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
