"""Personal data in made-up texts: numbers and addresses below belong to nobody."""

import random
import re

import pytest

from logpulse.llm import privacy
from logpulse.llm.common import python_ready

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn_by_hand(digits):
    values = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 if v > 9 else v for v in values) % 10 == 0


def certain_by_hand(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if kind == "ip" and max(map(int, match[0].split("."))) > 255 \
                    or kind == "card" and not (16 <= len(digits) <= 19 and luhn_by_hand(digits)) \
                    or kind == "phone" and not 8 <= len(digits) <= 15:
                continue
            found.append((kind, *match.span()))
    return found


def test_certain_spans_equal_plain_patterns():
    rng = random.Random(5)
    parts = ["@", ".", "-", "+", " ", "_", "%", "(", ")", "1", "255", "256", "0007", "4111", "1111", "a", "b.c", "é", "\n",
             "4111 1111-1111 1111", "+49 (30) 123-4567", "x@y.org", "10.0.0.1"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert [span[:3] for span in privacy.spans_of(text) if span[0] in privacy.CERTAIN] == certain_by_hand(text), text


@pytest.mark.parametrize("text,kinds", [
    ("Pay to DE89 3704 0044 0532 0130 00 today", ["iban"]),
    ("Pay to DE88 3704 0044 0532 0130 00 today", []),
    ("my card 378282246310005 expires", ["short_card"]),
    ("part 378282246310005 fits", []),
    ("SSN: 123-45-6789", ["social_security"]),
    ("row 123-45-6789", []),
    ("call (030) 555 0199 now", ["local_phone"]),
    ("between 1200 and 1300 people, 555 0199 of them", []),
    ("écrire à jo@mail.example.com", ["email"]),
])
def test_checksums_and_nearby_words_decide(text, kinds):
    assert [span[0] for span in privacy.spans_of(text)] == kinds


def test_spans_and_masks_of_a_table(spark):
    python_ready(spark)
    texts = ["é jo@mail.example.com, 10.0.0.1", None, "", "clean"]
    docs = spark.createDataFrame([(t, 1, "s") for t in texts], "text string, spans int, masked string")
    found = privacy.find_personal_data(docs).collect()
    assert [(s["kind"], s["start"], s["end"]) for s in found[0]["spans"]] == [("email", 2, 21), ("ip", 23, 31)]
    assert [row["masked"] for row in found] == ["é <email>, <ip>", None, "", "clean"]
    assert all(row["spans"] == [] for row in found[1:])
    assert privacy.find_personal_data(docs.limit(0)).count() == 0


def test_very_long_texts_take_time_in_proportion():
    for filler in ("a", "7", "+7", "a@", "7.", "7-", "A1B2"):
        privacy.spans_of(filler * 300_000)
