"""Target-distribution resampling: draw the documents that read most like a target corpus."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpulse.llm.common import python_ready, read_table, settle

#: Everything between words of lower-cased text; words are made of digits, letters and non-ASCII characters.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def bucket_lists(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all n-grams of 1 to `longest` words, text by text, and where each text begins in them.

    Words become dictionary numbers.  The numbers shifted by one word give pairs,
    pairs and numbers shifted again give triples, and so on; only distinct n-grams are hashed.
    """
    words = pc.split_pattern_regex(pc.ascii_lower(texts.cast(pa.large_string()).fill_null("")), _BETWEEN)
    flat, owner = pc.list_flatten(words), pc.list_parent_indices(words)
    solid = pc.greater(pc.binary_length(flat), 0)
    coded = pc.dictionary_encode(flat.filter(solid))
    names = coded.dictionary.cast(pa.large_binary()).to_pylist()
    number, owner = coded.indices.to_numpy().astype(np.int64), owner.filter(solid).to_numpy()
    sums = np.fromiter(map(zlib.crc32, names), np.int64, len(names))
    gram, found, owners = number, [sums[number]], [owner]
    for width in range(2, longest + 1):
        last = number[width - 1:]
        inside = owner[width - 1:] == owner[:len(last)]
        # gram[i] starts at the i-th word of which a shorter n-gram is complete.
        pairs = np.full(len(last), -1)
        pairs[inside] = gram[:len(last)][inside] * len(names) + last[inside]
        distinct, gram = np.unique(pairs, return_inverse=True)
        sums = np.array([zlib.crc32(b" " + names[pair % len(names)], int(sums[pair // len(names)])) if pair >= 0 else 0
                         for pair in distinct.tolist()], np.int64)
        found.append(sums[gram][inside])
        owners.append(owner[:len(last)][inside])
    found, owners = np.concatenate(found), np.concatenate(owners)
    if longest > 1:
        found = found[np.argsort(owners, kind="stable")]
    counts = np.bincount(owners, minlength=len(texts)) if len(owners) else np.zeros(len(texts), int)
    return found % buckets, np.append(0, np.cumsum(counts))


def _hash_features(longest: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, bounds = bucket_lists(batch.column(1), longest, buckets)
            words = bucket_lists(batch.column(1), 1, buckets)[1] if longest > 1 else bounds
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(found, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(words), pa.int64()), lists],
                                             ["doc_id", "n_words", "buckets"])

    return run


def hashed_features(docs: DataFrame, doc_id: Column, text: str, longest: int, buckets: int) -> DataFrame:
    """doc_id, number of words and the hash bucket of every n-gram, for each row of `docs`."""
    return docs.select(doc_id.cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        _hash_features(longest, buckets), "doc_id long, n_words long, buckets array<int>")


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs: one number for each bucket, whatever the size of the table."""
    counts = np.zeros(buckets)
    for row in features.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().collect():
        counts[row["bucket"]] = row["count"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the corpus, smoothed by one."""
    size = len(corpus)
    ratio = (target + 1) * (corpus.sum() + size) / ((corpus + 1) * (target.sum() + size))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weigh(gains: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = pa.array(gains)
        for batch in batches:
            lists = batch.column(2)
            bounds = lists.offsets.to_numpy()
            taken = values.take(pc.list_flatten(lists)).to_numpy()
            sums = np.append(0, np.cumsum(taken))
            bounds = bounds - bounds[0]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(bounds), pa.int64()), pa.array(np.diff(sums[bounds]), pa.int64())],
                ["doc_id", "n_words", "n_features", "weight"])

    return run


def _noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by seed and document."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


def _ranked(scored: DataFrame) -> DataFrame:
    """Number the rows from 1 by `first` (true first), score from high to low, and doc_id.

    Rows are sorted over all partitions at once.  A row's number is its place in its
    partition plus the rows of the partitions before, of which there is one count each.
    """
    order = [F.col("first").desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    placed = settle(scored.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("place", F.monotonically_increasing_id()), "scored-documents")
    placed = placed.withColumn("part", F.shiftright("place", 33))
    before = F.sum("rows").over(Window.orderBy("part")) - F.col("rows")
    offsets = placed.groupBy("part").agg(F.count(F.lit(1)).alias("rows")).select("part", before.alias("before"))
    in_part = F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(offsets, "part").withColumn("number", F.col("before") + in_part + 1)


def resample(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text", target_text: str = "text",
             longest: int = 2, buckets: int = 10_000, percent: int = 10, min_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw `percent` % of the documents without replacement, those like `target` more likely.

    Returns doc_id, n_features, weight, score and rank for each row of `docs`; rank
    (1, 2, 3 ...) is null for documents that are not drawn.

    Features are all runs of 1 to `longest` words, hashed into `buckets`.  A document's
    weight sums the gains of its features: by how much each is more frequent in
    `target` than in `docs`.  Its score adds Gumbel noise, so taking the highest scores draws in proportion
    to the weights (in thousandths of a natural logarithm).  The same seed draws the same documents.

    Texts are split and hashed once, by Arrow kernels.  The driver sees one count for each bucket.

    Documents under `min_words` words are scored but never drawn.  Null and empty texts
    have no features and weight 0.  Equal scores go by doc_id, a null doc_id last.  Repeated rows are
    counted and drawn each for itself.  An empty `docs` gives an empty result, and an empty `target` flat shares.
    """
    features = settle(hashed_features(docs, F.col(doc_id), text, longest, buckets), "hashed-features")
    wanted = hashed_features(target, F.lit(None), target_text, longest, buckets)
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets))
    weighed = features.mapInArrow(_weigh(gains), "doc_id long, n_words long, n_features long, weight long")
    scored = weighed.select("doc_id", "n_features", "weight", (F.col("weight") + _noise(F.col("doc_id"), seed)).alias("score"),
                            (F.col("n_words") >= min_words).alias("first"))
    ranked = _ranked(scored)
    drawn = ranked.where("first").count() * percent // 100
    return ranked.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("first") & (F.col("number") <= drawn), F.col("number")).alias("rank"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of all documents, drawn towards the single words of the benchmark texts."""
    python_ready(spark)
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), longest=1)
