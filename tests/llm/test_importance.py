"""Resampling towards a target corpus against a plain version; all texts are made up."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from logpulse.llm import importance
from logpulse.llm.common import python_ready


@pytest.fixture(scope="module", autouse=True)
def ready(spark):
    python_ready(spark)


def features_by_hand(text, longest):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    grams = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(gram.encode()) for gram in grams]


def draw_by_hand(rows, target, longest, buckets, percent, min_words):
    own = {i: features_by_hand(text, longest) for i, text in rows}
    corpus = Counter(f % buckets for _, features in own.values() for f in features)
    wanted = Counter(f % buckets for text in target for f in features_by_hand(text, longest)[1])
    size, wanted_size = sum(corpus.values()), sum(wanted.values())
    found = {}
    for i, (n_words, features) in own.items():
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (size + buckets) / ((corpus[b] + 1) * (wanted_size + buckets))))
                     for b in (f % buckets for f in features))
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        found[i] = [len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))]
    able = sorted((i for i, (n_words, _) in own.items() if n_words >= min_words), key=lambda i: (-found[i][2], i))
    ranks = {i: rank for rank, i in enumerate(able[:len(able) * percent // 100], 1)}
    return {i: (*values, ranks.get(i)) for i, values in found.items()}


@pytest.mark.parametrize("longest,percent", [(1, 10), (2, 40), (3, 100)])
def test_draw_equals_a_plain_version(spark, longest, percent):
    rng = random.Random(3)
    vocabulary = ["Alpha", "beta", "ÉTÉ", "été", "日本", "x1", "7", "don't", "a_b", "--", "\x00", "\n"] + [f"w{i}" for i in range(50)]
    rows = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([0, 3, 25, 60])))) for i in range(300)]
    rows += [(1000, None), (1001, "")]
    target = ["alpha beta x1 x1", None, "Été w1 w2 w3"]
    docs = spark.createDataFrame([(i, text, 0, "r") for i, text in rows], "doc_id long, text string, weight int, rank string")
    found = importance.resample(docs.repartition(5), spark.createDataFrame([(t,) for t in target], "text string"),
                                longest=longest, buckets=97, percent=percent)
    assert {row["doc_id"]: tuple(row)[1:] for row in found.collect()} == draw_by_hand(rows, target, longest, 97, percent, 20)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a " * 30), (1, "a " * 30), (None, "b " * 30)], "doc_id long, text string")
    found = importance.resample(docs, docs.limit(0), percent=100).collect()
    assert sorted(row["rank"] for row in found) == [1, 2, 3]
    assert importance.resample(docs.limit(0), docs).count() == 0
