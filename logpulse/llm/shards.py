"""Sharding: a uniform shuffle into shards of exact sizes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpulse.llm.common import read_table, settle

#: Rows that are put in order together, inside a shard.
ROWS_PER_BLOCK = 100_000


def draw_hypergeometric(good: int, total: int, drawn: int, rng: np.random.Generator) -> int:
    """How many of `drawn` rows out of `total` are among the `good` ones.

    Inverts the distribution over twelve deviations around its mode, which
    holds for populations of any size.
    """
    low, high = max(0, drawn - (total - good)), min(good, drawn)
    if low == high:
        return low
    mode = (drawn + 1) * (good + 1) // (total + 2)
    spread = 12 * int(np.sqrt(drawn * good / total * (1 - good / total)) + 2)
    k = np.arange(max(low, mode - spread), min(high, mode + spread) + 1, dtype=float)
    steps = (np.log(good - k[:-1]) + np.log(drawn - k[:-1])
             - np.log(k[1:]) - np.log(total - good - drawn + k[1:]))
    logs = np.append(0.0, np.cumsum(steps))
    sums = np.cumsum(np.exp(logs - logs.max()))
    return int(k[min(np.searchsorted(sums, rng.random() * sums[-1], side="right"), len(k) - 1)])


def communication_matrix(rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each partition sends to each shard, as a uniform shuffle would.

    Row sums are the sizes of the partitions; column sums differ by one at most.
    """
    rng = np.random.default_rng(seed)
    total = sum(rows)
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    matrix = []
    for size in rows:
        left, open_room, sent = size, sum(room), []
        for shard, free in enumerate(room):
            sent.append(draw_hypergeometric(free, open_room, left, rng) if left else 0)
            left, open_room = left - sent[-1], open_room - free
        room = [free - out for free, out in zip(room, sent)]
        matrix.append(sent)
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int = 8, seed: int = 11) -> DataFrame:
    """Shuffle `rows` uniformly into shards whose row counts differ by one at most.

    Returns struct `row` (the columns of `rows`), shard (from 0) and slot (place in the
    shard, gapless from 0).

    The rows are first written to the shared folder, so that partitions stay as they
    are if an executor is lost.  The counts from each partition to each shard
    are drawn from the multivariate hypergeometric distribution; the driver
    sees one number for each partition.  Each partition is permuted locally and cut by its
    counts; each shard is permuted again in blocks of random keys.

    Values don't matter: nulls, repeated rows and any columns are allowed.  An
    empty table gives an empty result.
    """
    fixed = settle(rows.select(F.struct("*").alias("row"))
                   .withColumn("place", F.monotonically_increasing_id()), "rows-to-shard")
    fixed = fixed.withColumn("partition", F.shiftright("place", 33))
    counts = sorted((r["partition"], r["count"]) for r in fixed.groupBy("partition").count().collect())
    matrix = communication_matrix([count for _, count in counts], shards, seed)
    cuts = [(partition, np.cumsum(sent).tolist()) for (partition, _), sent in zip(counts, matrix)]
    plan = rows.sparkSession.createDataFrame(cuts, "partition long, cuts array<long>")

    local = Window.partitionBy("partition").orderBy(F.xxhash64(F.lit(seed), "place"), "place")
    sent = (fixed.withColumn("rank", F.row_number().over(local)).join(plan, "partition")
            .withColumn("shard", F.size(F.filter("cuts", lambda cut: cut < F.col("rank")))))
    blocks = max(1, sum(count for _, count in counts) // shards // ROWS_PER_BLOCK)
    key = F.xxhash64(F.lit(seed + 1), "place")
    sent = settle(sent.select("row", "shard", key.alias("key"), F.pmod(key, F.lit(blocks)).alias("block")), "sent-rows")
    sizes = sent.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("rows"))
    upto = F.sum("rows").over(Window.partitionBy("shard").orderBy("block"))
    offsets = sizes.select("shard", "block", (upto - F.col("rows")).alias("before"))
    order = Window.partitionBy("shard", "block").orderBy("key")
    return (sent.withColumn("rank", F.row_number().over(order)).join(offsets, ["shard", "block"])
            .select("row", "shard", (F.col("before") + F.col("rank") - 1).alias("slot")))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document in a uniform shuffle into eight shards."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return shuffle_into_shards(docs).select("row.*", F.lit("rows").alias("law"), "shard", "slot",
                                            F.lit(None).cast("int").alias("grown_shard"))
