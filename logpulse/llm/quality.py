"""Quality rules: counters of repetition and noise, and divergence from the language."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.llm.common import python_ready, read_table, settle

#: Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in a is that it was for on with as by at from this be or an are "
    "der die das und den von zu mit sich des auf für ist im dem nicht ein eine als auch "
    "le la les et du un une dans est pour que qui sur par pas plus au avec ce il "
    "el los las en y por con no para se su del lo como más o pero sus al"
).split()
#: Classes of characters, as bins of a histogram.
CHARACTER_CLASSES = ("white space", "ASCII lower case", "ASCII upper case", "digit", "sentence mark",
                     "other ASCII", "letters beyond ASCII up to U+024F", "all other")

_WORD_BIN = {word.encode(): i for i, word in enumerate(dict.fromkeys(COMMON_WORDS))}
_SYMBOLS = [bytes([symbol]) for symbol in b"#*$%&|<>"]


def _class_table() -> np.ndarray:
    table = np.full(0x250, 6, np.uint8)
    table[:0x80] = 5
    for bin_, characters in enumerate((" \t\n\r\x0b\x0c", "abcdefghijklmnopqrstuvwxyz",
                                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:!?'\"-")):
        table[[ord(c) for c in characters]] = bin_
    return np.append(table, np.uint8(7))


_CLASS_OF = _class_table()

_FEATURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
             "classes array<double>, common array<double>")


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window that the text has twice or more."""
    if len(set(zip(words, words[1:], words[2:]))) >= len(words) - 2:
        return 0
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    repeated = np.fromiter((times[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:shift + len(windows)] |= repeated
    return int(covered.sum())


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.split(None, 1)]
    return len(lines) - len(set(lines))


def text_features(text: str | None) -> tuple:
    """Counters and histograms of one whole text; an absent text counts as empty."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()  # bytes split at ASCII white space only
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    classes = np.bincount(_CLASS_OF[np.minimum(points, len(_CLASS_OF) - 1)], minlength=len(CHARACTER_CLASSES))
    common = np.zeros(len(_WORD_BIN) + 1)
    if words:
        counts = Counter(data.lower().split())
        common[:-1] = [counts[word] for word in _WORD_BIN]
        common[-1] = len(words) - common.sum()
    return (len(words), len(text) - int(classes[0]), sum(map(data.count, _SYMBOLS)),
            _repeated_lines(data), _repeated_words(words),
            classes / max(1, len(text)), common / max(1, len(words)))


def _feature_frame(texts: pd.Series) -> pd.DataFrame:
    names = [field.split()[0] for field in _FEATURES.split(", ")]
    return pd.DataFrame([text_features(t) for t in texts], columns=names)


def _mean_histogram(column: str, bins: int) -> Column:
    return F.array(*[F.avg(F.col(column)[i]) for i in range(bins)])


def _divergence(a: Column, b: Column) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) of two histograms that sum to 1."""
    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    terms = F.zip_with(a, b, lambda x, y: part(x, y) + part(y, x))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda total, x: total + x) / 2))


def _share_divergence(others: Column, usual_others: Column) -> Column:
    """Distance of two shares of words that are not common words."""
    return _divergence(F.array(others, 1 - others), F.array(usual_others, 1 - usual_others))


def judge_quality(docs: DataFrame, text: str = "text", language: str = "lang", min_words: int = 50,
                  max_repeated_percent: int = 50, max_distance: float = 0.24, max_mixed_distance: float = 0.28,
                  max_class_distance: float = 0.25, max_word_distance: float = 0.4,
                  min_language_docs: int = 20) -> DataFrame:
    """Judge every document by its repetition and by how far it is from its language.

    Returns struct `doc` (the columns of `docs`), the counters n_words, word_chars, n_symbols,
    n_dup_lines and n_repeat_words, base_failed, class_distance, word_distance,
    share_distance and kept.

    References: per language, the mean histograms of character classes and of
    common words over all its documents that pass the base rules.  A document
    is rejected if it has fewer than `min_words` words, if over
    `max_repeated_percent` % of them lie in repeated three-word windows, or by its
    Jensen-Shannon distances from the reference:

    - The distance of the character classes and that of the share of common words
      add up to more than `max_distance`.  Strung-together words are a little
      odd in both.  The share alone is steady in short texts, where single words are not.
    - The distance of the whole histogram of common words is over `max_word_distance`:
      the text is in another language.

    - Texts under `min_words` words are never compared: their histograms are noise.
    - A document whose language is null is compared with the mean of all languages'
      documents; its sum may reach `max_mixed_distance`, as that mean fits no language well.
    - A language with fewer than `min_language_docs` good documents may have none of the
      common words: its documents are compared with that mean by character classes
      alone, up to `max_class_distance`.
    - Null and empty texts have zero counters and fail the base rules.
    - Ties at a bound pass; repeated rows are judged alike.
    """
    # Spark computes a function again for each filter on its result, in a Python worker of its own, unless told
    # that results may differ.
    features = F.pandas_udf(_feature_frame, _FEATURES).asNondeterministic()
    judged = docs.select(F.struct("*").alias("doc"), F.col(language).alias("language"), features(F.col(text)).alias("f"))
    failed = (F.col("f.n_words") < min_words) | (
        100 * F.col("f.n_repeat_words") > max_repeated_percent * F.col("f.n_words"))
    means = [_mean_histogram("f.classes", len(CHARACTER_CLASSES)).alias("usual_classes"),
             _mean_histogram("f.common", len(_WORD_BIN) + 1).alias("usual_common"),
             F.count(F.lit(1)).alias("good_docs")]
    by_language = settle(
        judged.where(~failed).groupBy("language").agg(*means), "language-references")

    def overall(usual: Column) -> Column:
        return F.sum(usual * F.col("good_docs")) / F.sum("good_docs")

    others = len(_WORD_BIN)
    everywhere = by_language.agg(
        F.array(*[overall(F.col("usual_classes")[i]) for i in range(len(CHARACTER_CLASSES))]).alias("all_classes"),
        overall(F.col("usual_common")[others]).alias("all_others"))
    known = by_language.where(F.col("language").isNotNull() & (F.col("good_docs") >= min_language_docs)) \
        .withColumnRenamed("language", "of_language")
    compared = (judged.join(known, F.col("language") == F.col("of_language"), "left")
                .join(F.broadcast(everywhere), how="left"))
    classes = F.coalesce("usual_classes", "all_classes")
    usual_others = F.when(F.col("language").isNull(), F.col("all_others")).otherwise(F.col("usual_common")[others])
    long_enough = F.col("f.n_words") >= min_words
    compared = (compared.withColumn("base_failed", failed)
                .withColumn("class_distance", F.when(long_enough, _divergence(F.col("f.classes"), classes)))
                .withColumn("word_distance",
                            F.when(long_enough, _divergence(F.col("f.common"), F.col("usual_common"))))
                .withColumn("share_distance",
                            F.when(long_enough, _share_divergence(F.col("f.common")[others], usual_others))))
    limit = (F.when(F.col("share_distance").isNull(), max_class_distance)
             .when(F.col("language").isNull(), max_mixed_distance).otherwise(max_distance))
    distance = F.coalesce("class_distance", F.lit(0.0)) + F.coalesce("share_distance", F.lit(0.0))
    near = (distance <= limit) & (F.coalesce("word_distance", F.lit(0.0)) <= max_word_distance)
    return compared.select("doc", "f.n_words", "f.word_chars", "f.n_symbols", "f.n_dup_lines", "f.n_repeat_words",
                           "base_failed", "class_distance", "word_distance", "share_distance",
                           (~F.col("base_failed") & near).alias("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality counters and verdict of every document."""
    python_ready(spark)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return judge_quality(docs).select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                      "n_repeat_words", "base_failed", "kept", "class_distance", "word_distance",
                                      "share_distance")
