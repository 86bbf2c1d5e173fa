"""Mixing sources to target weights: whole copies plus an exact random cut per source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpulse.llm.common import read_table, settle, word_count

#: Documents of a source are cut into ranges of their random key of about this many rows.
ROWS_PER_RANGE = 100_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Add the target words of every source to `sizes` (source, source_size, ...).

    Sources are ranked by code point, null last, and weigh `weights`, repeating.
    Together they get `share` of all words.  None gets more than `most` times its
    own; the excess goes to the others by weight.  That settles at one level L,
    target = min(most * size, L * weight), found from running sums over the
    sources in the order in which they reach their bound.  `sizes` has one row
    per source.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int"))
    bounded = sizes.withColumn("weight", weight).withColumn("bound", F.lit(most) * F.col("source_size"))
    order = Window.orderBy(F.col("bound") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.lit(share) * F.sum("source_size").over(everything)
             - F.coalesce(F.sum("bound").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    levelled = bounded.withColumn("level", level)
    reached = F.max(F.when(F.col("level") * F.col("weight") <= F.col("bound"), F.col("level"))).over(everything)
    target = F.least("bound", F.coalesce(F.col("reached") * F.col("weight"), F.col("bound"))).cast("double")
    return levelled.withColumn("reached", reached).select(*sizes.columns, target.alias("target"))


def mix_sources(docs: DataFrame, source: str = "source", text: str = "text", doc_id: str = "doc_id",
                weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                seed: int = 7) -> DataFrame:
    """How often, and how far, the mix takes every document.

    Returns the columns of `docs` inside struct `doc`, with size (words), source_size,
    target, copies (whole copies) and part (words of one more copy that is cut).
    A source whose target exceeds its size is repeated whole; what remains is
    taken in random order up to the exact budget, so `part` is set for the one
    document that the budget ends in.

    Documents get a random key hashed from `seed`, id and text.  Sizes are summed by
    ranges of that key; only the range in which a budget ends is sorted.  The same rows
    give the same mix on every run.  Rows equal in id and text share one key and
    share the rest of the budget evenly.  Null and empty texts have size 0 and
    one copy for every whole repetition; a null source is a source of its own.
    """
    keyed = docs.select(
        F.struct("*").alias("doc"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
        F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)).alias("key"))
    sized = settle(keyed.select("source", "size", "key"), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    plan = settle(
        source_targets(totals, weights, share, most)
        .withColumn("whole", F.when(F.col("source_size") > 0,
                                    F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", F.floor(F.col("target") - F.col("whole") * F.col("source_size")))
        .withColumn("ranges", F.ceil(F.col("rows") / ROWS_PER_RANGE)), "mix-plan")

    ranged = _with_source(sized, plan.select("source", "rest", "ranges")).withColumn("range", _range_of("key"))
    sums = ranged.groupBy("source", "range", "rest").agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("range"))
    last = (sums.withColumn("before", upto - F.col("words"))
            .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
            .select("source", "range", "before"))
    in_range = ranged.join(last.select(F.col("source").alias("of"), F.col("range").alias("last"), "before"),
                           F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("last")))
    by_key = in_range.groupBy("source", "rest", "before", "key").agg(F.sum("size").alias("words"))
    upto = F.col("before") + F.sum("words").over(Window.partitionBy("source").orderBy("key"))
    cuts = (by_key.withColumn("left", F.col("rest") - (upto - F.col("words")))
            .where((F.col("left") >= 0) & (F.col("left") < F.col("words")))
            .select("source", F.col("key").alias("cut_key"), "left", F.col("words").alias("cut_words")))
    final = settle(_with_source(plan, cuts, "left"), "mix-cuts")

    taken = _with_source(keyed, final.select("source", "source_size", "target", "whole", "ranges",
                                             "cut_key", "left", "cut_words"))
    before_cut = F.struct(_range_of("key"), F.col("key")) < F.struct(_range_of("cut_key"), F.col("cut_key"))
    extra = F.when(F.coalesce(before_cut, F.lit(False)), 1).otherwise(0)
    part = F.when(F.col("key") == F.col("cut_key"),
                  F.floor(F.col("size") * F.col("left") / F.col("cut_words"))).otherwise(0)
    return taken.select("doc", "size", "source_size", "target", (F.col("whole") + extra).cast("int").alias("copies"),
                        part.cast("long").alias("part"))


def _range_of(key: str) -> Column:
    """Range of a key: `ranges` equal steps over the upper 31 bits, in the order of the keys."""
    return F.floor((F.shiftright(key, 33) + 2**30) * F.col("ranges") / F.lit(2**31))


def _with_source(rows: DataFrame, by_source: DataFrame, how: str = "inner") -> DataFrame:
    """Join a table of one row per source; a null source is a source."""
    other = by_source.withColumnRenamed("source", "of_source")
    return rows.join(other, F.col("source").eqNullSafe(F.col("of_source")), how).drop("of_source")


def mixed_documents(docs: DataFrame, text: str = "text", **options: object) -> DataFrame:
    """The mix itself: the rows of `docs`, repeated; a copy that is cut has its first words only."""
    mixed = mix_sources(docs, text=text, **options)
    whole = F.when(F.col("copies") > 0, F.array_repeat(F.lit(-1).cast("long"), F.col("copies"))) \
        .otherwise(F.array().cast("array<long>"))
    cut = F.when(F.col("part") > 0, F.array(F.col("part"))).otherwise(F.array().cast("array<long>"))
    rows = mixed.select("doc", F.explode(F.concat(whole, cut)).alias("words"))
    pieces = F.split(F.col(f"doc.{text}"), r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    new_text = F.when(F.col("words") < 0, F.col(f"doc.{text}")) \
        .otherwise(F.array_join(F.slice(pieces, F.lit(1), F.greatest(F.col("words"), F.lit(0)).cast("int")), ""))
    return rows.select(*[new_text.alias(c) if c == text else F.col("doc")[c].alias(c) for c in docs.columns])


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the words that a mix of all sources at weights 5, 2, 1 takes of it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    mixed = mix_sources(docs)
    taken = F.col("size") * F.col("copies") + F.col("part")
    return mixed.select("doc.doc_id", "size", "source_size", "target", taken.alias("taken"),
                        F.col("doc.source").alias("source"))
