"""Toxicity: votes of the nearest labelled examples by TF-IDF cosine."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.llm.common import python_ready, read_table, settle

#: Examples in a block of the index.
BLOCK = 64
#: Letters of the stems that stand for a word's forms and compounds.
STEMS = (4, 5, 6, 7)
#: Weight of the usual rate among the votes.
PRIOR = 0.25
#: Rate of toxic texts that is assumed before any example is seen.
USUAL = 0.1
_MARKS = ".,;:!?\"'()[]{}<>*#$%&|-_/\\…«»“”„‚‘’¿¡"


def word_terms(word: str) -> tuple[str, ...]:
    """A word without outer marks, and its first letters, four to seven, as rough stems."""
    word = word.strip(_MARKS).lower()
    return tuple(t for t in (word, *[word[:size] + "*" for size in STEMS if len(word) > size]) if len(t) > 1)


class TermCounter:
    """Counts the terms of a vocabulary in whole texts; remembers what each word stands for.

    A text with any of them also counts all its words, as one more term.  So a long text
    that holds a telling word by chance is far from a short one made up of such words.
    """

    def __init__(self, vocabulary: list[str], remembered: int = 200_000):
        self.index = {term: i for i, term in enumerate(vocabulary)}
        self.remembered = remembered
        self.words: dict[str, tuple[int, ...]] = {}

    def _learn(self, word: str) -> tuple[int, ...]:
        if len(self.words) >= self.remembered:
            self.words.clear()
        found = self.words[word] = tuple(self.index[t] for t in word_terms(word) if t in self.index)
        return found

    def __call__(self, text: str | None) -> Counter[int]:
        counts: Counter[int] = Counter()
        words = 0
        for word, times in Counter((text or "").split()).items():
            terms = self.words.get(word)
            for term in self._learn(word) if terms is None else terms:
                counts[term] += times
            words += times
        if counts:
            counts[len(self.index)] = words
        return counts


class BlockMaxIndex:
    """Exact nearest examples by cosine, from an inverted index in blocks.

    For each term, the index lists the examples that have it, with their weights, and the
    largest weight in each block of examples.  The latter bound the cosine of all examples of a
    block, so blocks are opened in order of the bound until no other can reach the
    result.  Examples with equal vectors are held once, with their numbers of labels.
    """

    def __init__(self, examples: list[tuple[Counter[int], int]], idf: np.ndarray):
        self.idf = idf
        labels: dict[tuple, list[int]] = {}
        self.without = [0, 0]  # examples that have no term, by label
        for counts, label in examples:
            if counts:
                labels.setdefault(tuple(sorted(counts.items())), [0, 0])[label] += 1
            else:
                self.without[label] += 1
        vectors = [self.vector(dict(items)) for items in labels]
        # Examples that share their weightiest term stand together.
        leading = [(terms[weights.argmax()], weights.max()) for terms, weights in vectors]
        order = sorted(range(len(vectors)), key=leading.__getitem__)
        self.labels = np.array(list(labels.values()), float).reshape(-1, 2)[order]
        self.size = len(order)
        terms, weights = ([vectors[i][part] for i in order] for part in (0, 1))
        rows = np.repeat(np.arange(self.size), [len(own) for own in terms])
        terms, weights = np.concatenate([np.empty(0, int), *terms]), np.concatenate([np.empty(0), *weights])
        by_term = np.lexsort((rows, terms))
        terms, self.rows, self.weights = terms[by_term], rows[by_term], weights[by_term]
        self.begin = np.searchsorted(terms, np.arange(len(idf) + 1))
        group = terms * (self.size // BLOCK + 1) + self.rows // BLOCK
        starts = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(group) else np.empty(0, int)
        self.blocks = self.rows[starts] // BLOCK
        self.most = np.maximum.reduceat(self.weights, starts) if len(starts) else self.weights
        self.begin_blocks = np.searchsorted(terms[starts], np.arange(len(idf) + 1))

    def vector(self, counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """Terms and weights of length one."""
        terms = np.array(sorted(counts), int)
        weights = (1 + np.log([counts[term] for term in terms.tolist()])) * self.idf[terms]
        return terms, weights / np.linalg.norm(weights)

    def _cosines(self, terms: np.ndarray, weights: np.ndarray, block: int) -> np.ndarray:
        first, cosines = block * BLOCK, np.zeros(min(BLOCK, self.size - block * BLOCK))
        for term, weight in zip(terms, weights):
            start, end = self.begin[term:term + 2]
            low, high = start + np.searchsorted(self.rows[start:end], (first, first + BLOCK))
            cosines[self.rows[low:high] - first] += weight * self.weights[low:high]
        return cosines

    def nearest(self, query: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the k nearest distinct vectors; ties go to the earlier row."""
        bounds = np.zeros(self.size // BLOCK + 1)
        for term, weight in zip(*query):
            own = slice(*self.begin_blocks[term:term + 2])
            bounds[self.blocks[own]] += weight * self.most[own]
        rows, cosines = np.empty(0, int), np.empty(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(rows) == k and bounds[block] < cosines[-1] - 1e-9:
                break
            found = self._cosines(*query, block)
            rows = np.append(rows, block * BLOCK + np.arange(len(found)))
            cosines = np.append(cosines, found)
            best = np.lexsort((rows, -cosines.round(9)))[:k]
            rows, cosines = rows[best], cosines[best]
        return rows[cosines > 0], cosines[cosines > 0]

    def score(self, counts: Counter[int], k: int) -> tuple[float, list[float]]:
        """Share of toxic votes, and the cosines of the examples that voted."""
        usual = (self.without[1] + USUAL) / (sum(self.without) + 1)
        if not counts or not self.size:
            return usual, []
        rows, cosines = self.nearest(self.vector(counts), k)
        votes = self.labels[rows] * (cosines ** 2)[:, None]
        return float((votes[:, 1].sum() + PRIOR * usual) / (votes.sum() + PRIOR)), cosines.round(4).tolist()


def _term_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
    for batch in batches:
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
            counts[label].update({t for word in set((text or "").split()) for t in word_terms(word)})
    terms = list(counts[0].keys() | counts[1].keys())
    yield pa.RecordBatch.from_pydict(
        {"term": terms, "clean": [counts[0][t] for t in terms], "toxic": [counts[1][t] for t in terms]},
        pa.schema([("term", pa.string()), ("clean", pa.int64()), ("toxic", pa.int64())]))


def _document_frequency(vocabulary: list[str]) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count_terms, found, docs = TermCounter(vocabulary), Counter(), 0
        for batch in batches:
            docs += len(batch)
            for text in batch["text"]:
                found.update(count_terms(text).keys())
        yield pd.DataFrame({"term": [*found, -1], "docs": [*found.values(), docs]})

    return run


def _count_terms(vocabulary: list[str]) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count_terms = TermCounter(vocabulary)
        for batch in batches:
            counts = [count_terms(text) for text in batch["text"]]
            yield pd.DataFrame({"label": batch["label"], "terms": [list(c) for c in counts], "times": [list(c.values()) for c in counts]})

    return run


def fit_index(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000,
              min_examples: int = 5) -> tuple[list[str], BlockMaxIndex]:
    """Choose terms and index the labelled examples.

    `docs` has doc_id and text, `labels` doc_id and label (0 or 1).  About
    `max_examples` labelled rows, chosen by a hash of their id, become examples.
    All terms that tell the labels apart by chi-squared are kept; their inverse document
    frequency counts all documents.  The driver sees the examples' counts of these terms.
    """
    labelled = labels.where(F.col("label").isin(0, 1)).groupBy("doc_id").agg(F.max("label").alias("label"))
    share = min(1.0, max_examples / max(1, labelled.count()))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # The sample is bounded by max_examples, whatever the size of the corpus.
    examples = settle(docs.join(F.broadcast(chosen), "doc_id").select("text", F.col("label").cast("int")), "examples")
    by_label = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    clean, toxic = by_label.get(0, 0), by_label.get(1, 0)
    terms = (examples.mapInArrow(_term_labels, "term string, clean long, toxic long")
             .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .where(F.col("clean") + F.col("toxic") >= min_examples))
    gap = F.col("toxic") * F.lit(float(clean)) - F.col("clean") * F.lit(float(toxic))
    seen = (F.col("clean") + F.col("toxic")).cast("double")
    chi_squared = gap * gap / (seen * (F.lit(clean + toxic + 1.0) - seen))
    # Many thousand terms are tried, and copies of a text share all of theirs: only a rate
    # of toxic examples far from the usual one tells.
    strong = chi_squared > 60.0 * max(1, clean) * max(1, toxic) / (clean + toxic + 1)
    vocabulary = sorted(r["term"] for r in terms.where(strong).select("term").collect())
    frequency = {r["term"]: r["docs"] for r in
                 docs.select("text").mapInPandas(_document_frequency(vocabulary), "term long, docs long")
                 .groupBy("term").agg(F.sum("docs").alias("docs")).collect()}
    total = frequency.get(-1, 0)
    idf = np.array([np.log((1 + total) / (1 + frequency.get(i, 0))) + 1 for i in range(len(vocabulary))]
                   + [1.0])  # every text has words
    counted = [(Counter(dict(zip(r["terms"], r["times"]))), r["label"]) for r in examples.mapInPandas(
        _count_terms(vocabulary), "label int, terms array<int>, times array<long>").toLocalIterator()]
    return vocabulary, BlockMaxIndex(counted, idf)


def score_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   label: str = "toxic", neighbours: int = 15, **options: int) -> DataFrame:
    """Score every document by the labels of its nearest examples.

    Returns struct `doc` (the columns of `docs`), score (0 to 1) and evidence (cosines of the
    examples that voted).  `labels` holds the rows to learn from; see
    `fit_index` for its bounds.  An example votes with its squared cosine.  A light
    vote at the rate of examples without any known term steadies the score, and
    is the score of texts without such a term, empty and null ones included.  Without
    any label, every text scores USUAL.

    Labels other than 0 and 1 are ignored; of repeated labels of a document the
    highest counts.  Repeated documents get equal scores.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    vocabulary, index = fit_index(texts, labels.select("doc_id", F.col(label).alias("label")), **options)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, index))

    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vocabulary, index = shared.value
        count_terms = TermCounter(vocabulary)
        for batch in batches:
            yield pd.DataFrame([index.score(count_terms(t), neighbours) for t in batch], columns=["score", "evidence"])

    scored = F.pandas_udf(scores, "score double, evidence array<double>", _SERIES_ITERATOR)(F.col(text))
    return docs.select(F.struct("*").alias("doc"), scored.alias("s")).select("doc", "s.score", "s.evidence")


#: The kind of pandas UDF that sees a partition's batches one after another.
_SERIES_ITERATOR = F.PandasUDFType.SCALAR_ITER


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    python_ready(spark)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    scored = score_toxicity(docs, labels).withColumn("doc_id", F.col("doc.doc_id"))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"), "evidence")
