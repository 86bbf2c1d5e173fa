"""Packing: fill training windows online with a fixed number of open windows."""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.llm.common import python_ready, read_table, settle

TOKENIZER_FILE = "word_bpe_49k.json"
#: Ends every document.
END_ID = 2
#: Leftover windows of about this many partitions are merged together.
PARTITIONS_PER_MERGE = 16

_LATIN = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Sentence marks after a letter or digit; no token holds both.
_MARKS = r"([A-Za-zÀ-ÖØ-öø-ÿ0-9])([.,;:!?]+)([ \t\n\r]|$)"


class BatchTokenizer:
    """Token ids of many whole texts at once.

    For a tokenizer that drops white space and lower-cases, ids of a text are the ids of its
    chunks, one after another.  Each distinct chunk of a batch is encoded once.  Ids of chunks that a batch holds
    several times are kept for later batches, up to `remembered` chunks.
    """

    def __init__(self, path: str, remembered: int = 300_000):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.remembered = remembered
        self.known: dict[str, bytes] = {}

    def _encode(self, chunk: str) -> bytes:
        if not _LATIN.fullmatch(chunk):
            return array("I", self.tokenizer.encode(chunk, add_special_tokens=False).ids).tobytes()
        piece = chunk.lower()
        if not piece.isascii():
            (piece, _), = self.bytes.pre_tokenize_str(piece)
        return array("I", [token.id for token in self.tokenizer.model.tokenize(piece)]).tobytes()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and where each text begins in them; a null text has none."""
        texts = pc.ascii_lower(texts.cast(pa.large_string()).fill_null(""))
        chunks = pc.split_pattern_regex(pc.replace_substring_regex(texts, _MARKS, r"\1 \2\3"), r"[\x20\x09-\x0D]+")
        coded = pc.dictionary_encode(pc.list_flatten(chunks))
        places, names = coded.indices.to_numpy(), coded.dictionary.to_pylist()
        encoded, new = [self.known.get(name) for name in names], []
        for number, name in enumerate(names):
            if encoded[number] is None:
                encoded[number] = self._encode(name)
                new.append(number)
        repeated = np.bincount(places, minlength=len(names)) > 1
        for number in new:
            if repeated[number] and len(self.known) < self.remembered:
                self.known[names[number]] = encoded[number]

        ids = np.frombuffer(b"".join(encoded), np.uint32)
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        first, lengths = (np.cumsum(sizes) - sizes)[places], sizes[places]
        ends = np.append(0, np.cumsum(lengths))
        bounds = chunks.offsets.to_numpy()
        return ids[np.arange(ends[-1]) + np.repeat(first - ends[:-1], lengths)], ends[bounds - bounds[0]]


class OpenWindows:
    """A fixed number of windows that take pieces best-fit.

    `put` returns (window, offset).  When a piece fits no open window and all
    places are taken, the fullest window is closed for it.
    """

    def __init__(self, places: int, size: int):
        self.places, self.size = places, size
        self.used: dict[int, int] = {}
        self.started = 0

    def put(self, length: int) -> tuple[int, int]:
        best = max((w for w, used in self.used.items() if used + length <= self.size),
                   key=lambda w: self.used[w], default=None)
        if best is None:
            if len(self.used) == self.places:
                del self.used[max(self.used, key=self.used.__getitem__)]
            best, self.started = self.started, self.started + 1
            self.used[best] = 0
        offset = self.used[best]
        self.used[best] += length
        if self.used[best] == self.size:
            del self.used[best]
        return best, offset


_PLACED = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, partition long, window long, "
           "offset long, ids binary, left_open boolean")
_PLACED_ARROW = pa.schema([(name, {"binary": pa.binary(), "boolean": pa.bool_()}.get(kind, pa.int64()))
                           for name, kind in (field.split() for field in _PLACED.split(", "))])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(_PLACED_ARROW)
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, _PLACED_ARROW)],
                                      schema=_PLACED_ARROW)


def _place(path: str, size: int, places: int, with_ids: bool, end_id: int):
    """Place all pieces of a partition; last come the windows that are still open, with the room they use as length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The tokenizer goes with the partition: Python workers live on for other stages.
        encode, windows = BatchTokenizer(path), OpenWindows(places, size)
        partition = TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            tokens, bounds = encode(batch.column(1))
            for doc_id, first, last in zip(batch.column(0).to_pylist(), bounds[:-1], bounds[1:]):
                ids = np.append(tokens[first:last], end_id).astype("<u4")
                for start in range(0, len(ids), size):
                    piece = ids[start:start + size].tobytes()
                    window, offset = windows.put(len(piece) // 4)
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), len(ids), partition, window,
                                 offset, piece if with_ids else None, False))
            yield _batch(rows)
        yield _batch([(None, None, used, None, None, partition, window, None, None, True)
                      for window, used in windows.used.items()])

    return run


def _merge(size: int):
    """Put leftover windows of one group together, the longest first."""
    def run(key, rows):
        rows = rows.sort_values(["used", "partition", "window"], ascending=[False, True, True])
        windows = OpenWindows(len(rows), size)
        placed = [windows.put(int(used)) for used in rows["used"]]
        first = {}
        for (window, _), partition, number in zip(placed, rows["partition"], rows["window"]):
            first.setdefault(window, (partition, number))
        return rows.assign(into_partition=[first[w][0] for w, _ in placed],
                           into_window=[first[w][1] for w, _ in placed],
                           shift=[offset for _, offset in placed])

    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text",
                   size: int = 4096, places: int = 64, with_ids: bool = True) -> DataFrame:
    """Cut documents into pieces and pack these into sequences of at most `size` tokens.

    Returns a row for each piece: doc_id, start and length in its document, ids_crc32,
    doc_tokens, sequence_id, offset in the sequence, and `ids` (little-endian
    32-bit ids) if `with_ids`.  Every document ends with END_ID; a longer one than
    `size` is cut into full sequences and a rest, others stay in one piece.

    Each partition keeps `places` open windows, puts a piece where it leaves the
    least room, and closes the fullest window if none has room.  A closed window is final.  Those still open
    at the end of a partition are merged with the leftovers of other partitions.
    Memory is bounded by one batch and the open windows.

    Null and empty texts are documents of END_ID alone.  Repeated rows are packed
    each for itself; other columns are ignored.
    """
    placed = settle(docs.select(F.col(doc_id).cast("long"), text)
                    .mapInArrow(_place(tokenizer_path, size, places, with_ids, END_ID), _PLACED), "pieces", compression="zstd")
    windows = placed.where("left_open").withColumnRenamed("length", "used")
    group = F.floor(F.col("partition") / PARTITIONS_PER_MERGE).alias("merge")
    columns = "merge long, partition long, window long, used long"
    moves = settle(
        windows.select(group, "partition", "window", "used").groupBy("merge")
        .applyInPandas(_merge(size), f"{columns}, into_partition long, into_window long, shift long")
        .drop("merge", "used"), "merged-windows")
    merged = placed.where("not left_open").join(moves, ["partition", "window"], "left")
    sequence = F.shiftleft(F.coalesce("into_partition", "partition"), 32) + F.coalesce("into_window", "window")
    ids = ["ids"] if with_ids else []
    return merged.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", sequence.alias("sequence_id"),
                         (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"), *ids)


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, as checksummed pieces."""
    python_ready(spark)
    return pack_documents(read_table(spark, tables_dir, "documents"), default_tokenizer(), with_ids=False)
