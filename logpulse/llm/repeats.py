"""Periodic runs: stretches of a text that repeat the same words over and over."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logpulse.llm.common import settle
from logpulse.llm.words import WordHasher, mix

#: A run has at least this many words, and holds its period at least so many times.
LEAST_WORDS = 6
LEAST_PERIODS = 4
#: Tiles start every 10 and are 16 times as long as the shortest period they are searched for.
_STRIDE, _VIEW = 10, 16
_SPACES = r"[\x20\x09-\x0D]+"


def _doubled(windows: np.ndarray, width: int) -> np.ndarray:
    """Hashes of windows twice as wide as `width`; past the end stand zeros."""
    later = np.zeros_like(windows)
    later[:len(windows) - width] = windows[width:]
    return mix(windows * np.uint64(0x9E3779B97F4A7C15) + later)


def _grid(lengths: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Multiples of `step` below each length, with the number of the length they belong to."""
    counts = -(-lengths // step)
    owner = np.repeat(np.arange(len(lengths)), counts)
    return owner, (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * step


class TileSolver:
    """Stretches of words that equal the word one period later, tile by tile.

    Periods are taken by octave: from s up to 2s - 1.  A text is laid out in
    overlapping tiles of 16 s words.  In a tile, every 2 s words lies a boundary.  Its Z-functions say, for
    each period q, how many words after (and before) it equal the word q later.
    They are read off hashes of windows of 1, 2, 4 ... words.  A run holds its period four times, so at
    least one boundary has s equal words after it; periods for which no boundary has are left out at once.

    A tile gives a stretch only if it is long enough for a run by what the tile sees
    of it.  Tiles overlap by as much, so the pieces of a longer stretch touch or overlap.
    """

    def __init__(self, words: np.ndarray, first: np.ndarray):
        """`first` holds where each text begins in `words`, and the end."""
        self.lengths = np.diff(first)
        texts = len(self.lengths)
        self.starts = first[:-1] + np.arange(texts)
        # After each text stands a mark that equals nothing else.
        marked = mix(np.arange(len(words) + texts, dtype=np.uint64) + np.uint64(1 << 63))
        marked[np.arange(len(words)) + np.repeat(np.arange(texts), self.lengths)] = words
        self.windows = [marked]

    def _hashes(self, level: int, places: np.ndarray) -> np.ndarray:
        while len(self.windows) <= level:
            self.windows.append(_doubled(self.windows[-1], 1 << (len(self.windows) - 1)))
        return self.windows[level][np.minimum(places, len(self.windows[0]) - 1)]

    def _after(self, x: np.ndarray, y: np.ndarray, level: int) -> np.ndarray:
        """How many words from x on equal those from y on."""
        equal = np.zeros(len(x), np.int64)
        for step in range(level, -1, -1):
            equal += (self._hashes(step, x + equal) == self._hashes(step, y + equal)).astype(np.int64) << step
        return equal

    def _before(self, x: np.ndarray, y: np.ndarray, level: int) -> np.ndarray:
        """How many words up to x equal those up to y, where x < y."""
        equal = np.zeros(len(x), np.int64)
        for step in range(level, -1, -1):
            left = x - equal - (1 << step)
            same = self._hashes(step, np.maximum(left, 0)) == self._hashes(step, np.maximum(left, 0) + y - x)
            equal += (same & (left >= 0)).astype(np.int64) << step
        return equal

    def _octave(self, octave: int) -> np.ndarray:
        s = 1 << octave
        long_enough = np.flatnonzero(self.lengths >= max(LEAST_WORDS, LEAST_PERIODS * s))
        owner, boundary = _grid(self.lengths[long_enough], 2 * s)
        owner = long_enough[owner]
        place = self.starts[owner] + boundary
        row, offset = np.nonzero(self._hashes(octave, place)[:, None]
                                 == self._hashes(octave, place[:, None] + s + np.arange(s)))
        period = offset + s
        tile = boundary[row] // (_STRIDE * s)
        # The first words of a tile are the last ones of the tile before.
        again = np.flatnonzero((tile > 0) & (boundary[row] - tile * _STRIDE * s < (_VIEW - _STRIDE) * s))
        row, period = np.append(row, row[again]), np.append(period, period[again])
        view = np.append(tile, tile[again] - 1) * _STRIDE * s
        x, at = place[row], boundary[row]
        start = np.maximum(at - self._before(x, x + period, octave + 3), view)
        end = np.minimum(at + self._after(x, x + period, octave + 3), view + _VIEW * s)
        enough = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period) - period
        return np.unique(np.stack([owner[row], period, start, end], 1)[enough], axis=0)

    def __call__(self) -> np.ndarray:
        """Rows of text, period, first word and end of each piece found."""
        octaves = (int(self.lengths.max(initial=0)) // LEAST_PERIODS).bit_length()
        return np.concatenate([np.empty((0, 4), np.int64), *map(self._octave, range(octaves))])


_PIECES = "array<struct<period long, start long, end long>>"


def _solve(texts: pa.Array) -> pa.Array:
    """The pieces found in each text."""
    hasher, counts, pieces = WordHasher(fold_case=False), [], [np.empty((0, 3), np.int64)]
    for words, first in hasher(texts):
        found = TileSolver(words, first)()
        found = found[np.argsort(found[:, 0], kind="stable")]
        counts.append(np.bincount(found[:, 0], minlength=len(first) - 1))
        pieces.append(found[:, 1:])
    ends = np.append(0, np.cumsum(np.concatenate(counts))) if counts else np.zeros(1, int)
    columns = [pa.array(column) for column in np.concatenate(pieces).T]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, ["period", "start", "end"]))


def _stitched(pieces: DataFrame) -> DataFrame:
    """Join the pieces of each text and period to runs: text_key, start, length, period.

    A run of period 3 also repeats after 6 words; the same stretch counts with its smallest period.
    """
    by_period = Window.partitionBy("text_key", "period").orderBy("start", "end")
    reached = F.max("end").over(by_period.rowsBetween(Window.unboundedPreceding, -1))
    run = F.sum(F.when(F.col("start") <= F.col("reached"), 0).otherwise(1)).over(by_period)
    return (pieces.distinct().withColumn("reached", reached).withColumn("run", run)
            .groupBy("text_key", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .groupBy("text_key", "start", (F.col("end") + F.col("period") - F.col("start")).alias("length"))
            .agg(F.min("period").alias("period")))


def find_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """Find every periodic run of words, and the text with each run cut down to its first period.

    Returns struct `doc` (the columns of `docs`), `runs` and `collapsed`.  A run is a
    stretch of at least 6 words in which each word equals the word one period
    later, at least four periods long; it ends where a neighbouring word would break it.  `runs` lists
    start (from 0), period (the smallest one) and length in words, by start and then period.
    `collapsed` holds the words that are left, joined by one space.

    1. Tasks lay out each text in tiles for each octave of periods and solve
       every tile by itself (`TileSolver`).
    2. The pieces found are shuffled by text and period and stitched where they touch.
    3. Runs are joined to the texts that have pieces.  Other texts are never shuffled.

    Work grows with n log n for a text of n words; memory with about 8 log n bytes a word of the longest text.
    A null text has no runs and stays null; an empty one stays empty.  Repeated rows
    each get their result.  An empty table gives an empty result.
    """
    # Not taken for deterministic, so that Spark does not search a text again to filter it.
    pieces = F.arrow_udf(_solve, _PIECES).asNondeterministic()(F.col(text))
    rows = docs.select(F.struct("*").alias("doc"), pieces.alias("pieces"))
    repeating = settle(rows.where(F.size("pieces") > 0).withColumn("key", F.xxhash64(F.col("doc")[text])), "repeating-texts")
    runs = settle(_stitched(repeating.select(F.col("key").alias("text_key"), F.inline("pieces"))), "repeated-runs")

    # Between the dropped words of one run and the next ones lie words that are kept.
    by_drop = Window.partitionBy("text_key").orderBy(F.col("start") + F.col("period"))
    dropped_to = F.col("start") + F.col("length")
    kept_from = F.coalesce(F.max(dropped_to).over(by_drop.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    gaps = runs.withColumn("kept_from", kept_from).withColumn("kept", F.col("start") + F.col("period") - F.col("kept_from"))
    per_text = gaps.groupBy("text_key").agg(
        F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"),
        F.sort_array(F.collect_list(F.when(F.col("kept") > 0, F.struct("kept_from", "kept")))).alias("gaps"),
        F.max(dropped_to).alias("rest_from"))
    between = F.flatten(F.transform("gaps", lambda gap: F.slice("words", gap["kept_from"] + 1, gap["kept"])))
    rest = F.slice("words", F.col("rest_from") + 1, F.greatest(F.size("words") - F.col("rest_from"), F.lit(0)))
    cut = repeating.join(settle(per_text, "repeats-by-text"), F.col("key") == F.col("text_key")) \
        .withColumn("words", F.filter(F.split(F.col("doc")[text], _SPACES), lambda word: word != "")) \
        .select("doc", "runs", F.array_join(F.concat(between, rest), " ").alias("collapsed"))
    none = F.array().cast(cut.schema["runs"].dataType).alias("runs")
    return rows.where(F.size("pieces") == 0).select(
        "doc", none, F.btrim(F.regexp_replace(F.col("doc")[text], _SPACES, " ")).alias("collapsed")).unionAll(cut)


def repeat_digests(docs: DataFrame) -> DataFrame:
    """The longest run of every document, with checksums of all its runs and of the collapsed text."""
    found = find_repeats(docs)
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","),
        r["period"].cast("string"), F.lit("\n"))), "")
    length, period = -F.col("longest.shorter"), F.col("longest.period")
    return found.withColumn("longest", longest).select(
        "doc.doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2(F.coalesce("collapsed", F.lit("")), 256).alias("collapsed_sha256"))
