"""Personal data: patterns propose spans, checksums confirm them, words nearby adjust their score."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.llm.common import python_ready, read_table

#: Kinds that are always reported, in the order of reports.
CERTAIN = ("email", "ip", "card", "phone")
#: Lowest score of a span of another kind.
LEAST_SCORE = 0.6
#: How many characters before a span, and after it, are searched for words.
NEARBY = 48

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Up to four numbers joined by dots, so that a long row of them is passed over once.
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+){0,3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")


def luhn(digits: str) -> bool:
    """Checksum of card numbers."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod97(account: str) -> bool:
    """Checksum of international account numbers: country and check digits last, letters as 10 to 35."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses by their @ signs: a run without one is read once, however long it is."""
    at, used = text.find("@"), 0
    while at >= 0:
        before = text[used:at]
        name = len(before) - len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if name else None
        if domain:
            yield at - name, domain.end()
        used = domain.end() if domain else at + 1
        at = text.find("@", used)


def _ips(text: str) -> Iterator[tuple[int, int]]:
    for found in _DOTTED.finditer(text):
        parts = found[0].split(".")
        if len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts):
            yield found.span()


def _cards(text: str) -> Iterator[tuple[int, int]]:
    for found in _CARD.finditer(text):
        digits = _NO_DIGIT.sub("", found[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            yield found.span()


def _phones(text: str) -> Iterator[tuple[int, int]]:
    for found in _PHONE.finditer(text):
        if 8 <= len(_NO_DIGIT.sub("", found[0])) <= 15:
            yield found.span()


class Rule(NamedTuple):
    """A kind of span that is reported when its score is high enough."""

    kind: str
    pattern: re.Pattern
    confirms: Callable[[str], bool]
    score: float
    nearby: re.Pattern
    #: Added when a word of `nearby` stands close.
    support: float


def _words(*words: str) -> re.Pattern:
    return re.compile(rf"(?i)\b(?:{'|'.join(words)})\b")


RULES = (
    Rule("iban", re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"),
         lambda span: mod97(span.replace(" ", "")), 0.8, _words("iban", "account", "bank", "konto", "compte", "cuenta"), 0.2),
    Rule("short_card", re.compile(r"(?<![0-9])(?<![0-9][ -])3[0-9]{3}[ -]?[0-9]{6}[ -]?[0-9]{4,5}(?![ -]?[0-9])"),
         lambda span: luhn(_NO_DIGIT.sub("", span)), 0.4, _words("card", "credit", "amex", "diners", "karte", "carte", "tarjeta"), 0.4),
    Rule("social_security", re.compile(r"(?<![0-9-])[0-8][0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
         lambda span: span[:3] not in ("000", "666") and span[4:6] != "00" and span[7:] != "0000",
         0.4, _words("ssn", "social security"), 0.5),
    Rule("local_phone", re.compile(r"(?<![0-9+(.-])\(?[0-9]{2,5}\)?[ ./-][0-9]{3,4}[ .-]?[0-9]{3,5}(?![0-9-])"),
         lambda span: 8 <= len(_NO_DIGIT.sub("", span)) <= 12, 0.2,
         _words("phone", "tel", "telephone", "mobile", "fax", "call", "telefon", "teléfono", "téléphone"), 0.5),
)
KINDS = (*CERTAIN, *(rule.kind for rule in RULES))


def spans_of(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of personal data in one text, by kind and then start."""
    found = [("email", *span, 1.0) for span in _emails(text)]
    for kind, search in (("ip", _ips), ("card", _cards), ("phone", _phones)):
        found += [(kind, *span, 1.0) for span in search(text)]
    starts, ends = [], []
    for start, end in sorted(span[1:3] for span in found):
        if ends and start < ends[-1]:
            ends[-1] = max(end, ends[-1])
        else:
            starts.append(start)
            ends.append(end)
    for rule in RULES:
        for match in rule.pattern.finditer(text):
            start, end = match.span()
            after = bisect_right(ends, start)
            if not rule.confirms(match[0]) or after < len(ends) and starts[after] < end:
                continue
            around = f"{text[max(0, start - NEARBY):start]} {text[end:end + NEARBY]}"
            score = rule.score + (rule.support if rule.nearby.search(around) else 0)
            if score >= LEAST_SCORE:
                found.append((rule.kind, start, end, round(score, 3)))
    return found


def masked(text: str, spans: list[tuple[str, int, int, float]]) -> str:
    """The text with each span replaced by its kind, as in `<email>`; of overlapping spans, the first counts."""
    parts, done = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
            done = end
    return "".join([*parts, text[done:]])


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
_FOUND = "array<struct<kind string, start long, end long, score double>>"


def _search(texts: pa.Array) -> pa.Array:
    spans, rest = [], []
    for text in texts:
        text = text.as_py()
        own = spans_of(text) if text else []
        spans.append([dict(zip(("kind", "start", "end", "score"), span)) for span in own])
        # Most texts hold no personal data and need no copy.
        rest.append(masked(text, own) if own else None)
    return pa.StructArray.from_arrays([pa.array(spans, _SPANS), pa.array(rest, pa.string())], ["spans", "masked"])


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Find personal data in whole texts.

    Returns struct `doc` (the columns of `docs`), `spans` and `masked`, the text with
    every span replaced by its kind.  A span has kind, start, end (in characters, end
    exclusive) and score.  They are listed by kind as in KINDS, then by start.

    E-mail and IP addresses, card numbers (Luhn) and international phone numbers are always
    reported.  Account numbers (mod-97), shorter card numbers, social security numbers and local
    phone numbers are reported if checks and words nearby give them a score of LEAST_SCORE; they never overlap the former.

    A null or empty text has no spans and stays as it is.  Repeated rows are judged alike.
    """
    search = F.arrow_udf(_search, f"struct<spans {_FOUND}, masked string>")
    found = docs.select(F.struct("*").alias("doc"), search(F.col(text)).alias("found"))
    return found.select("doc", F.col("found.spans").alias("spans"), F.coalesce("found.masked", F.col("doc")[text]).alias("masked"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts, all spans, and a checksum of the certain ones."""
    python_ready(spark)
    found = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    certain = F.filter("spans", lambda span: span["kind"].isin(*CERTAIN))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc.doc_id", *map(count, CERTAIN), F.sha2(_listed(certain), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
