"""Near duplicates: an exact Jaccard join of word shingles."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpulse.llm.common import python_ready, read_table, settle
from logpulse.llm.components import connected_components
from logpulse.llm.words import WordHasher, mix

#: Shingles of the documents in one block of a tile.
BLOCK_SHINGLES = 1 << 18
#: One in so many sets of a block's size goes to all blocks of its cluster.
PIVOT_SHARE = 4
#: Bitmaps take less room than texts, so a tile of them has blocks so many times larger.
BITMAP_BLOCKS = 16

class Shingler:
    """Sets of hashed word shingles, for many texts at once."""

    def __init__(self, width: int):
        self.width = width
        self.hasher = WordHasher(fold_case=True)

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The sorted distinct shingles of each text; none for a null or blank one."""
        for words, first in self.hasher(texts):
            for start, end in zip(first[:-1], first[1:]):
                own = words[start:end]
                width = min(self.width, len(own))
                if not width:
                    yield own
                    continue
                shingles = np.full(len(own) - width + 1, width, np.uint64)
                for place in range(width):
                    shingles = mix(shingles + own[place:place + len(shingles)])
                yield np.unique(shingles)


class PartKeys:
    """Keys of which two sets share one if their Jaccard similarity reaches the bound.

    Sets are banded by size.  Two similar sets lie in one band or in two
    neighbouring ones and differ in at most D shingles, where D follows from the band.
    Shingles are dealt by hash into D + 1 + S parts, so at least 1 + S parts are equal.
    A part's key is the hash of its content.  Empty parts have none, as many sets
    would share them: a set with over S empty parts is dealt again by other hashes,
    and in the end gives each shingle as a key.
    """

    DEALS = 4

    def __init__(self, percent: int):
        self.percent = percent
        self.lows = [1]

    def band(self, size: int) -> int:
        """Band of a size; band b holds the sizes from lows[b] up to below lows[b + 1]."""
        while self.lows[-1] <= size:
            self.lows.append(self.lows[-1] * 100 // self.percent + 1)
        return int(np.searchsorted(self.lows, size, side="right")) - 1

    def _of_band(self, shingles: np.ndarray, band: int) -> Iterator[np.ndarray]:
        low, high = self.lows[band], self.lows[band + 1] - 1
        differ = high * (100 - self.percent) // self.percent
        if not differ:
            return  # only equal sets are similar
        empty = (differ + 1) * math.exp(-low / (differ + 1))
        spare = math.ceil(empty + 3 * math.sqrt(empty))
        parts = differ + 1 + spare
        for deal in range(self.DEALS):
            mixed = mix(shingles + np.uint64(deal + 1))
            part = (mixed % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            filled, first = np.unique(part[order], return_index=True)
            content = np.add.reduceat(mix(mixed)[order], first)
            yield mix(content + mix(np.uint64((band * self.DEALS + deal) << 32) + filled.astype(np.uint64)))
            if parts - len(filled) <= spare:
                return
        yield mix(shingles + np.uint64(band))

    def __call__(self, shingles: np.ndarray) -> tuple[np.ndarray, int]:
        """Keys to meet sets of the own band and larger ones, then keys to meet smaller ones; how many are the first."""
        band = self.band(len(shingles))
        none = np.empty(0, np.uint64)
        own = np.concatenate([none, *self._of_band(shingles, band)])
        below = np.concatenate([none, *self._of_band(shingles, band - 1)]) if band else none
        return np.concatenate([own, below]), len(own)


_PROFILE = "doc_id long, text_key long, n_shingles long, set_id long, band int, own_keys int, keys array<long>"


def _profiles(width: int, percent: int, with_keys: bool):
    schema = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("n_shingles", pa.int64()),
                        ("set_id", pa.int64()), ("band", pa.int32()), ("own_keys", pa.int32()),
                        ("keys", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, keys_of, seen = Shingler(width), PartKeys(percent), set()
        for batch in batches:
            sizes, ids, bands, own_keys, keys = [], [], [], [], []
            for shingles in shingler(batch.column(2)):
                with np.errstate(over="ignore"):
                    set_id = int(mix(np.add.reduce(mix(shingles)) + np.uint64(len(shingles))).astype(np.int64))
                sizes.append(len(shingles))
                ids.append(set_id if len(shingles) else None)
                # Copies met by one task need their keys once.
                new = with_keys and len(shingles) and set_id not in seen
                found, own = keys_of(shingles) if new else (None, None)
                keys.append(found.astype(np.int64) if new else None)
                own_keys.append(own)
                bands.append(keys_of.band(len(shingles)) if len(shingles) else None)
                seen.add(set_id)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                 pa.array(bands, pa.int32()), pa.array(own_keys, pa.int32()), pa.array(keys, pa.list_(pa.int64()))], schema=schema)

    return run


def _bitmap_width(size: float) -> int:
    return 1 << max(9, int(4 * size).bit_length())


def _bitmap(shingles: np.ndarray, bits: int) -> np.ndarray:
    marks = np.zeros(bits, bool)
    marks[(shingles % np.uint64(bits)).astype(np.int64)] = True
    return np.packbits(marks)


def _connecting_pairs(size: np.ndarray, marks: np.ndarray, percent: int, blocks: np.ndarray | None, largest: float,
                      known: np.ndarray | None = None, shared: Callable[[int, int], int] | None = None) -> list[tuple[int, int]]:
    """Links that connect all sets joined by similar pairs; a pair already connected is left out.

    A bitmap of hashed shingles bounds the overlap of a pair from above: each bit that only one of them has
    stands for a shingle that the other lacks.  Pairs that may pass are settled by `shared`, the size of
    their intersection; without it they all count.
    """
    order = np.argsort(size, kind="stable")
    size, marks = size[order], marks[order]
    root = np.arange(len(size)) if known is None else np.unique(known[order], return_inverse=True)[1]
    own_block, links = np.zeros(len(size), int) if blocks is None else blocks[order], []
    ends = np.searchsorted(size, size * 100 // percent, side="right")
    for i in range(np.searchsorted(size, largest, side="right")):
        others = np.arange(i + 1, ends[i])
        others = others[(root[others] != root[i]) & ((blocks is None) | (own_block[others] != own_block[i]))]
        if not len(others):
            continue
        only_i = np.bitwise_count(marks[i] & ~marks[others]).sum(1, dtype=np.int64)
        only_j = np.bitwise_count(marks[others] & ~marks[i]).sum(1, dtype=np.int64)
        most = np.minimum(size[i] - only_i, size[others] - only_j)
        for j in others[100 * most >= percent * (size[i] + size[others] - most)]:
            if root[i] == root[j]:
                continue
            common = shared(order[i], order[j]) if shared else None
            if common is None or 100 * common >= percent * (size[i] + size[j] - common):
                links.append((int(order[i]), int(order[j])))
                root[root == root[j]] = root[i]
    return links


def similar_pairs(sets: list[np.ndarray], percent: int, blocks: np.ndarray | None = None,
                  largest: float = math.inf, known: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect all sets joined by similar pairs; a pair already connected is left out.

    `known` names the groups that are connected from the start.
    Pairs whose smaller set has over `largest` shingles are not compared; with `blocks`,
    neither are pairs within a block.
    """
    size = np.array([len(s) for s in sets])
    bits = _bitmap_width(size.mean())
    marks = np.stack([_bitmap(s, bits) for s in sets]).view(np.uint64)
    return _connecting_pairs(size, marks, percent, blocks, largest, known,
                             lambda i, j: len(np.intersect1d(sets[i], sets[j], assume_unique=True)))


def _bitmaps(width: int, percent: int):
    """Replace the text, the last column, by a bitmap whose width all sets of a cluster have."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, bands = Shingler(width), PartKeys(percent)
        for batch in batches:
            marks = []
            for shingles, band in zip(shingler(batch.column("text")), batch.column("band").to_pylist()):
                bands.band(len(shingles))
                marks.append(_bitmap(shingles, _bitmap_width(bands.lows[band])).tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(marks, pa.binary())],
                                             [*batch.schema.names[:-1], "marks"])

    return run


def _possible_links(percent: int):
    """Links that connect the sets of a tile whose bitmaps allow that they are similar."""
    def run(rows: pa.Table) -> pa.Table:
        size, node, band = (rows[name].to_numpy() for name in ("n_shingles", "node", "band"))
        marks = np.frombuffer(b"".join(rows["marks"].to_pylist()), np.uint64).reshape(len(size), -1)
        bands = PartKeys(percent)
        bands.band(int(size.max()))
        while len(bands.lows) < band[0] + 2:
            bands.band(bands.lows[-1])
        cross = rows["low"][0].as_py() != rows["high"][0].as_py()
        links = _connecting_pairs(size, marks, percent, rows["block"].to_numpy() if cross else None, bands.lows[band[0] + 1] - 1)
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(node[list(a)] if links else [], pa.int64()), "b": pa.array(node[list(b)] if links else [], pa.int64())})

    return run


def _compare(width: int, percent: int):
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        shingler, bands, found = Shingler(width), PartKeys(percent), []
        set_ids, known = rows["set_id"].to_numpy(), rows["known"].to_numpy()
        blocks, cross = rows["block"].to_numpy(), rows["low"][0].as_py() != rows["high"][0].as_py()
        text = rows["text"].chunk(0) if rows["text"].num_chunks else pa.array([], pa.string())
        sets = list(shingler(text))
        own_bands = rows["band"].to_numpy()
        for _, members in pd.Series(range(len(sets))).groupby(rows["cluster"].to_numpy()):
            members = members.to_numpy()
            own = [sets[i] for i in members]
            bands.band(max(map(len, own)))
            largest = bands.lows[own_bands[members[0]] + 1] - 1
            links = similar_pairs(own, percent, blocks[members] if cross else None, largest, known[members])
            found += [(set_ids[members[i]], set_ids[members[j]]) for i, j in links]
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _with_texts(texts: DataFrame, members: DataFrame) -> DataFrame:
    members = members.withColumnsRenamed({"doc_id": "of_doc", "text_key": "of_text"})
    return texts.join(members, F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_key") == F.col("of_text")))


def _blocks(weight: Column) -> Column:
    return F.ceil(weight / BLOCK_SHINGLES)


def _in_blocks(members: DataFrame) -> DataFrame:
    """Members of clusters with the number of blocks that their cluster is cut into."""
    weights = members.groupBy(F.col("cluster").alias("c")).agg(_blocks(F.sum("n_shingles")).alias("blocks"))
    return members.join(weights, F.col("cluster") == F.col("c")).drop("c")


def _finer_clusters(texts: DataFrame, large: DataFrame, width: int, percent: int) -> DataFrame:
    """Cut clusters of several blocks into those sets that may be similar by their bitmaps.

    Keys that unlike sets happen to share chain many of them together, the more the larger the corpus.
    """
    node = F.xxhash64("set_id", "band")
    rows = _with_texts(texts, large).select(
        "cluster", "band", "n_shingles", node.alias("node"), F.ceil(F.col("blocks") / BITMAP_BLOCKS).alias("blocks"), "text")
    rows = rows.mapInArrow(_bitmaps(width, percent), "cluster long, band int, n_shingles long, node long, blocks long, marks binary")
    tiles = rows.withColumn("block", F.pmod("node", "blocks")) \
        .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))) \
        .withColumns({"low": F.least("block", "with"), "high": F.greatest("block", "with")}).drop("blocks", "with")
    links = tiles.groupBy("cluster", "low", "high").applyInArrow(_possible_links(percent), "a long, b long")
    finer = connected_components(links)
    return large.drop("blocks").join(finer, node == F.col("node")).withColumn("cluster", F.col("component")).drop("node", "component")


def _links_in_tiles(texts: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Similar pairs (a, b) among the members of each tile, whose texts are fetched by document."""
    tiles = _with_texts(texts, members).select(
        "tile", "low", "high", (F.col("blocks") == 1).alias("small"), "cluster", "band", "block", "set_id", "known", "text")
    return tiles.groupBy("tile", "low", "high", "small").applyInArrow(_compare(width, percent), "a long, b long")


def _tiles_across(placed: DataFrame, groups: DataFrame) -> DataFrame:
    """Tiles for the pairs that `groups` leaves open in clusters of several blocks.

    Nothing is open within a group.  So the largest group of a cluster meets only the rest,
    and a cluster that is one group needs no tile.
    """
    placed = placed.join(groups, F.col("set_id") == F.col("node"), "left") \
        .withColumn("known", F.coalesce("component", "set_id")).drop("node", "component")
    weights = placed.groupBy("cluster", "known").agg(F.sum("n_shingles").alias("weight")) \
        .groupBy(F.col("cluster").alias("c")).agg(F.max(F.struct("weight", "known")).alias("main"), F.sum("weight").alias("weight"))
    weights = weights.select("c", F.col("main.known").alias("main"), _blocks(F.col("main.weight")).alias("main_blocks"),
                             _blocks(F.col("weight") - F.col("main.weight")).alias("rest_blocks"))
    in_main = F.col("known") == F.col("main")
    # Blocks of the rest come first; those of the main group follow.
    return (placed.join(weights.where("rest_blocks > 0"), F.col("cluster") == F.col("c"))
            .withColumn("block", F.when(in_main, F.col("rest_blocks") + F.pmod("set_id", "main_blocks"))
                        .otherwise(F.pmod("set_id", "rest_blocks")))
            .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("rest_blocks") - 1 + F.when(in_main, 0)
                                                     .otherwise(F.col("main_blocks")))))
            .withColumns({"tile": F.col("cluster"), "low": F.least("block", "with"), "high": F.greatest("block", "with")}))


def _similar_groups(texts: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Groups (node, component) of the sets that similar pairs connect; pairs are looked for within clusters."""
    placed = settle(_in_blocks(members), "placed-members")
    finer = _finer_clusters(texts, placed.where("blocks > 1"), width, percent)
    placed = settle(_in_blocks(placed.where("blocks = 1").drop("blocks").unionByName(finer)), "finer-members")
    total = placed.agg(F.sum("n_shingles")).first()[0] or 0

    def compared(tiles: DataFrame) -> DataFrame:
        return _links_in_tiles(texts, tiles, width, percent)

    own_block = F.pmod("set_id", "blocks")
    pivot = F.pmod(F.xxhash64("set_id"), PIVOT_SHARE * F.col("blocks")) == 0
    inside = placed.withColumn("known", F.col("set_id")).withColumn("block", F.explode(
        F.when(pivot, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array(own_block))))
    tile = F.when(F.col("blocks") == 1, F.pmod("cluster", F.lit(max(1, total // BLOCK_SHINGLES)))).otherwise(F.col("cluster"))
    links = settle(compared(inside.withColumns({"tile": tile, "low": F.col("block"), "high": F.col("block")})), "links-in-blocks")
    across = _tiles_across(placed.where("blocks > 1"), settle(connected_components(links), "groups-in-blocks"))
    return settle(connected_components(links.union(compared(across))), "groups")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of `percent` % or more.

    Returns (doc_id, text_key, n_shingles, component_id, kept): a row for each row of
    `docs`.  component_id is the smallest doc_id that similar pairs lead to; kept marks
    the rows of one document of each group, whose text hashes to text_key.

    1. Every document gives keys by parts of its set (`PartKeys`); similar sets share one.
    2. Sets of one size band, and the next larger one, that share a key form clusters.
       Large ones are mostly chains of unlike sets, and are cut up by bitmaps first.
    3. Clusters are cut into blocks of bounded size, which compare all their pairs by
       bitmap and then exactly (`similar_pairs`).  A few sets go to all blocks and connect them.
       Pairs in two blocks are compared only where no connection is known yet.
    4. Components of the links found are the groups.

    No similar pair is missed.  Equal sets are compared once.  Shingles, sets and texts
    are told apart by 64-bit hashes.

    Words are runs without ASCII white space, A-Z lower-cased.  A text with fewer
    words than a shingle is one shingle; null and blank texts have none, and
    stay alone.  Repeated rows fall into one group; other columns are ignored.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(F.col(text)).alias("text_key"),
                        F.col(text).alias("text"))
    profiles = settle(texts.mapInArrow(_profiles(shingle_words, percent, False), _PROFILE).drop("own_keys", "keys"), "profiles")
    # Keys take as much room as the texts, so they are made on the way to their only use and never stored.
    # A set stands once in its own band and once among the larger sets of the band below.
    keys = texts.mapInArrow(_profiles(shingle_words, percent, True), _PROFILE).select("set_id", "band", "own_keys", F.posexplode("keys").alias("place", "key"))
    in_band = F.when(F.col("place") < F.col("own_keys"), F.col("band")).otherwise(F.col("band") - 1)
    keys = keys.select("key", F.xxhash64("set_id", in_band).alias("a"))
    first = F.min("a").over(Window.partitionBy("key"))
    clusters = settle(connected_components(keys.select("a", first.alias("b")).where("a <> b")), "clusters")

    placed_sets = profiles.select("set_id", "doc_id", "text_key", "n_shingles",
                                  F.explode(F.array("band", F.col("band") - 1)).alias("band"))
    members = (placed_sets.join(clusters, F.xxhash64("set_id", "band") == F.col("node"))
               .groupBy("set_id", "band", "component").agg(F.min(F.struct("doc_id", "text_key", "n_shingles")).alias("m")))
    members = settle(members.select("set_id", "band", F.col("component").alias("cluster"), "m.*"), "members")
    # Few texts have a near duplicate: let Spark filter the others out before the shuffle,
    # by a Bloom filter whose size it bounds.
    conf, threshold = docs.sparkSession.conf, "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold"
    usual = conf.get(threshold)
    conf.set(threshold, "1m")
    try:
        groups = _similar_groups(texts, members, shingle_words, percent)
    finally:
        conf.set(threshold, usual)

    grouped = profiles.join(groups, F.col("set_id") == F.col("node"), "left") \
        .select("doc_id", "text_key", "n_shingles", F.coalesce("component", "set_id").alias("group"))
    smallest = settle(
        grouped.where(F.col("group").isNotNull()).groupBy(F.col("group").alias("of_group"))
        .agg(F.min("doc_id").alias("first_id"),
             F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first")), "group-heads")
    own = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    return (grouped.join(smallest, F.col("group") == F.col("of_group"), "left")
            .select("doc_id", "text_key", "n_shingles", F.coalesce("first_id", "doc_id").alias("component_id"),
                    F.coalesce(own == F.col("first"), F.lit(True)).alias("kept")))


def _row_key(doc_id: Column, text_key: Column) -> Column:
    return F.xxhash64(doc_id.isNull(), doc_id, text_key)


def one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options: int) -> DataFrame:
    """The rows of `docs`, with one document of each group of near duplicates.

    Rows equal in id and text are one document and leave one row.
    """
    kept = near_duplicates(docs, doc_id, text, **options).where("kept") \
        .select(_row_key(F.col("doc_id"), F.col("text_key")).alias("kept_key"))
    key = _row_key(F.col(doc_id).cast("long"), F.xxhash64(F.col(text)))
    # One key for both steps: whole texts are shuffled once at most.
    rows = docs.select(F.struct("*").alias("doc"), key.alias("key"))
    return rows.join(kept, F.col("key") == F.col("kept_key"), "left_semi").dropDuplicates(["key"]).select("doc.*")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 90 % or more."""
    python_ready(spark)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs, shingle_words=3, percent=90).select("doc_id", "n_shingles", "component_id")
