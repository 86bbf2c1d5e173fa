"""Periodic runs against brute force; all texts are made up."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logpulse.llm import repeats
from logpulse.llm.common import python_ready
from logpulse.llm.words import WordHasher


@pytest.fixture(scope="module", autouse=True)
def ready(spark):
    python_ready(spark)


def runs_by_brute_force(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                length = i + period - start
                if length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((start, period, length) for (start, length), period in found.items())


def texts_with_runs():
    rng = random.Random(7)
    texts = [None, "", " \n ", "a", "a a a a a", "a a a a a a", "A a A a A a A a", "x " * 500]
    for size in (30, 100, 700, 3000):
        for alphabet in ("ab", "abcdefghij", [str(i) for i in range(900)]):
            for _ in range(4):
                words = [rng.choice(alphabet) for _ in range(size)]
                for _ in range(3):
                    at, period = rng.randrange(size), rng.randint(1, size // 4)
                    for i in range(at + period, min(size, at + rng.randint(3, 9) * period)):
                        words[i] = words[i - period]
                texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    return texts


def collapsed_by_hand(words, runs):
    dropped = {i for start, period, length in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def test_runs_equal_brute_force(spark):
    texts = texts_with_runs()
    rows = [(i, text, "k", 1) for i, text in enumerate(texts)] + [(900, texts[-1], "k", 1), (None, texts[-1], "k", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_key string, runs int").repartition(3)
    for row in repeats.find_repeats(docs).collect():
        words = (row["doc"]["text"] or "").split()
        expected = runs_by_brute_force(words)
        assert [tuple(r) for r in row["runs"]] == expected
        assert (row["collapsed"] or "") == collapsed_by_hand(words, expected)
        assert (row["collapsed"] is None) == (row["doc"]["text"] is None)
    assert repeats.find_repeats(docs.limit(0)).count() == 0


def test_pieces_of_a_run_over_many_tiles_touch():
    text = " ".join(str(i % 3) for i in range(5000))
    words, first = next(WordHasher(fold_case=False)(pa.array(["q " * 77, text])))
    found = repeats.TileSolver(words, first)()
    pieces = sorted((start, end) for owner, period, start, end in found.tolist() if (owner, period) == (1, 3))
    assert len(pieces) > 100 and pieces[0][0] == 0 and pieces[-1][1] == 4997
    assert all(later <= end for (_, end), (later, _) in zip(pieces, pieces[1:]))


def test_digests_of_a_longest_run(spark):
    docs = spark.createDataFrame([(1, "b a a a a a a c c c c c c"), (2, None)], "doc_id long, text string")
    first, second = sorted(repeats.repeat_digests(docs).collect())
    assert first[:6] == (1, 2, 1, 6, 1, 6000)
    digest = spark.range(1).select(F.sha2(F.lit("1,6,1\n7,6,1\n"), 256), F.sha2(F.lit("b a c"), 256), F.sha2(F.lit(""), 256)).first()
    assert first[6:] == digest[:2]
    assert second[1:6] == (0, None, None, None, None) and second[6:] == (digest[2], digest[2])


def test_word_hashes_tell_words_apart():
    words, first = next(WordHasher(fold_case=False)(pa.array(["ab Ab ab", None, "", "\tab\n"])))
    assert first.tolist() == [0, 3, 3, 3, 4]
    assert words[0] == words[2] == words[3] != words[1]
    folded, _ = next(WordHasher(fold_case=True)(pa.array(["ab Ab"])))
    assert len(np.unique(folded)) == 1
