"""Likelihoods: the single-word score against a plain version, and what the model adds on held-out texts."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from slopewise.llm.corpus import read_documents
from slopewise.llm.language_model import ModelSettings, score_texts, sums_by_feature
from tests.conftest import tables_dir


def tokens_of(text) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), ""]


@pytest.mark.parametrize("frequent", [8, 1 << 16])
def test_base_score_equals_a_plain_version(spark, frequent):
    docs = read_documents(spark, tables_dir("odd")).repartition(5)
    learn_from = docs.where("doc_id % 3 > 0")
    counts = Counter(t for r in learn_from.collect() for t in tokens_of(r.text))
    total, distinct = sum(counts.values()), len(counts)
    want = []
    for r in docs.collect():
        own = tokens_of(r.text)
        base = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own)
        want.append((r.doc_id, len(own), sum(counts[t] > 0 for t in own), total, base))
    got = score_texts(docs, learn_from, ModelSettings(frequent=frequent)).collect()
    order = lambda row: (row[0] is None, row[0] or 0, row[1:3], row[4])
    for a, b in zip(sorted((tuple(r)[:5] for r in got), key=order), sorted(want, key=order), strict=True):
        assert a[:4] == b[:4] and a[4] == pytest.approx(b[4], rel=1e-9)


def test_context_helps_on_held_out_texts(spark):
    docs = read_documents(spark, tables_dir("sf0.01"))
    scores = score_texts(docs.where("doc_id % 5 = 0"), docs.where("doc_id % 5 > 0")).selectExpr("sum(score) / sum(n_tokens)", "sum(base_score) / sum(n_tokens)").first()
    assert scores[0] > scores[1]


@pytest.mark.parametrize("kinds", [1, 3, 500, 8192])
def test_rows_are_summed_by_feature(kinds):
    chance = np.random.default_rng(kinds)
    rows, column = chance.normal(size=(4000, 5)).astype(np.float32), (chance.integers(0, kinds, 4000) // chance.integers(1, 9, 4000)).astype(np.uint16)
    used, count, total = sums_by_feature(rows, column)
    assert sorted(used) == sorted(set(column)) and count.sum() == len(column)
    for feature, n, row in zip(used, count, total, strict=True):
        same = rows[column == feature].astype(float)
        assert n == len(same) and row == pytest.approx(same.sum(axis=0), abs=1e-3)
    assert [len(x) for x in sums_by_feature(rows[:0], column[:0])] == [0, 0, 0]
