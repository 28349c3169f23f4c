"""Personal data: fixed patterns against plain regular expressions, hostile texts, and patterns learned from words."""

from __future__ import annotations

import random
import re
import time

from slopewise.llm import personal_data as P

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text: str) -> dict[str, list]:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    return {
        "emails": [m.span() for m in EMAIL.finditer(text)],
        "ips": [m.span() for m in IP.finditer(text) if all(int(x) <= 255 for x in m[0].split("."))],
        "cards": [m.span() for m in CARD.finditer(text) if 14 <= len(digits(m)) <= 19 and luhn(digits(m))],
        "phones": [m.span() for m in PHONE.finditer(text) if 10 <= len(digits(m)) <= 15],
    }


def test_fixed_patterns_equal_plain_expressions_on_random_texts():
    chance = random.Random(7)
    pieces = ["a", "b-", "@", ".", "x.y", "1", "25", "255", "256", "00", " ", "-", "+", "(", ")", "4111 1111 1111 1111", "+49 30 1234567", "é", "\n", "10.0.0.1"]
    for _ in range(4000):
        text = "".join(chance.choices(pieces, k=chance.randrange(40)))
        assert {name: getattr(P, name)(text) for name in ("emails", "ips", "cards", "phones")} == plain_spans(text), text


def test_very_long_numbers_and_tokens_take_no_time():
    """Made-up hostile texts."""
    begun = time.monotonic()
    assert P.ips("0" * 5000 + "1.2.3.4") == [(0, 5007)]
    for text in ("7" * 1_000_000, "1." * 500_000, "a" * 1_000_000, "a." * 500_000, "key=" * 250_000, "+1" * 500_000, "a@" * 500_000, "x" + "." * 1_000_000, "_" * 1_000_000, "1 " * 500_000):
        for search in (P.emails, P.ips, P.cards, P.phones):
            search(text)
        P.values_in_context(text, [])
    assert time.monotonic() - begun < 60


def test_words_before_certain_identifiers_reveal_others(spark):
    """Made-up identifiers: certain ones behind two plain words, then others behind the same words."""
    certain = [f"My access phrase {i:032x}ab is secret" for i in range(17, 23)]
    texts = [*certain, "my access phrase QX-7731-ZK please", "the access phrase QX-7731-ZK", "room number QB773188 is free", f"token: {'Ab1' * 200}", f"token: {'9f' * 20}", f"token: {'8e' * 20}", f"token: {'7d' * 20}", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    spans = {r.doc_id: r.spans for r in P.personal_data(docs).collect()}
    start = texts[6].index("QX")
    assert spans[6] == f"secret:{start}:{start + 10}" and spans[7] == "secret:18:28"
    assert spans[8] == "" and spans[9] == "secret:7:607" and spans[13] == spans[14] == ""
