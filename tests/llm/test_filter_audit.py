"""The filter audit against a plain version that runs every order document by document."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from slopewise.llm.filter_audit import SketchSettings, filter_interactions

SCHEMA = "doc_id bigint, text string, source string, mask string, n bigint"


def failed_filters(rows) -> list[set[str]]:
    found = []
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id is not None and any(r[0] is not None and r[0] < doc_id and (r[1] or "") == text for r in rows),
        }
        found.append({name for name, failed in fails.items() if failed})
    return found


def plain_audit(rows, labels) -> dict:
    failed = failed_filters(rows)
    good, toxic = ({d for d, *marks in labels if d is not None and marks[i] == 1} for i in range(2))
    out, shapley = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in {r[2] or "" for r in rows}:
            left = [i for i, r in enumerate(rows) if (r[2] or "") == part]
            everything = list(left)
            for step, name in enumerate(order, 1):
                removed = [i for i in left if name in failed[i]]
                left = [i for i in left if name not in failed[i]]
                earlier = sum(name in failed[i] for i in everything) - len(removed)
                only = sum(failed[i] == {name} for i in everything)
                lost = [sum(rows[i][0] in ids for i in removed) for ids in (good, toxic)]
                out[part, order, step] = (len(left), len(removed), earlier, only, *lost)
                shapley[part, name] += len(removed)
    return {(part, order, step): (*found, shapley[part, order[step - 1]]) for (part, order, step), found in out.items()}


def made_up_rows():
    """Made-up documents: each filter alone and with others, copies, nulls, a shared id, a repeated row."""
    prose = " ".join(f"word{i}" for i in range(60))
    texts = [prose, prose + " more", prose + " # sign", "Short", "", None, prose, "few few few " * 40, "LOUD " * 60, "é" * 30 + "A" * 2, "x\x0by\x1cz", "|" + prose]
    sources = ["web", "book", None, ""]
    rows = [(i, text, sources[i % 4], "clash", i) for i, text in enumerate(texts * 3, 1)]
    return [*rows, rows[0], (1, "another text under one id", "web", None, None), (None, prose, "web", None, None), (None, None, None, None, None)]


def test_every_order_equals_the_plain_version(spark):
    rows = made_up_rows()
    labels = [(1, 1, 0), (2, 0, 1), (3, 1, 1), (4, None, None), (7, 1, None), (7, 1, None), (12, 0, 1), (None, 1, 1), (900, 1, 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    marks = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    for settings in (None, SketchSettings(counters_per_text=0, slots=1)):
        found = filter_interactions(docs, marks, settings).collect()
        assert {tuple(r[:3]): tuple(r[3:]) for r in found} == plain_audit(rows, labels)
        assert len(found) == 3 * 600


def test_no_documents_give_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert filter_interactions(none, spark.createDataFrame([], "doc_id bigint, quality int, toxic int")).count() == 0
