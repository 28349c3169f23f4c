"""Nearest neighbours and hard negatives against brute force, odd vectors included."""

from __future__ import annotations

import math

import numpy as np
import pytest

from slopewise.llm.hard_negatives import MiningSettings, ThresholdIndex, hard_negatives
from slopewise.llm.nearest_vectors import SearchSettings, nearest_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, rank string, cell string, score string"


def made_up_vectors(count: int, length: int, seed: int = 3):
    """Made-up vectors: a third all but equal, exact copies, ties, and rows that cannot be compared."""
    chance = np.random.default_rng(seed)
    vectors = chance.normal(size=(count, length)).astype(np.float32) / np.float32(math.sqrt(length))
    vectors[: count // 3] = vectors[0] + chance.normal(size=(count // 3, length)).astype(np.float32) / 500
    vectors[count // 2 : count // 2 + 40] = vectors[count // 2]
    rows = [(i, vector.tolist(), int(label)) for i, (vector, label) in enumerate(zip(vectors, chance.integers(0, 4, count), strict=True))]
    nothing = [None] * length
    odd = [(None, rows[0][1], 1), (count, None, 1), (count + 1, nothing, 2), (count + 2, [math.nan] * length, 0), (count + 3, [math.inf] * length, 0),
           (count + 4, [0.0] * length, 1), (count + 5, rows[5][1], None), (count + 6, [], 1), (count + 7, [1.0], 1), rows[7], rows[7]]
    return rows, [(*row, "x", None, "y") for row in [*rows, *odd]]


def plain_neighbours(rows, every, nearest):
    vectors = {i: np.array(v, np.float64) for i, v, _ in rows}
    out = {}
    for query in vectors:
        if query % every == 0:
            scores = sorted(((-float((vectors[query] * v).sum()), i) for i, v in vectors.items() if i != query))
            out[query] = [(i, -score) for score, i in scores[:nearest]]
    return out


def test_search_without_partitions_is_exact(spark):
    rows, table = made_up_vectors(300, 12)
    found = {}
    for r in nearest_vectors(spark.createDataFrame(table, SCHEMA).repartition(3), "vec_id % 10 = 0", SearchSettings(nearest=7)).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    want = plain_neighbours([*rows, (305, rows[5][1], None)], 10, 7)
    assert {q: [ranks[i + 1] for i in range(len(ranks))] for q, ranks in found.items()} == want


def test_partitions_find_nine_tenths_of_all_neighbours(spark):
    rows, table = made_up_vectors(3000, 24)
    settings = SearchSettings(nearest=10, sample=2048, partitions=8)
    found = nearest_vectors(spark.createDataFrame(table, SCHEMA), "vec_id % 20 = 0", settings).collect()
    want = {(q, i) for q, best in plain_neighbours(rows, 20, 10).items() for i, _ in best}
    assert len(found) == len(want) and len(want & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(want)


def plain_negatives(rows, every, settings):
    whole = {i: (np.floor(settings.scale * np.array(v, np.float64)).astype(np.int64), label) for i, v, label in rows}
    out = set()
    for anchor, (vector, label) in whole.items():
        if anchor % every:
            continue
        scored = sorted((-int(vector @ v), i, lab == label) for i, (v, lab) in whole.items() if i != anchor)
        for positive, p in [(-s, i) for s, i, same in scored if same][: settings.positives]:
            fitting = [(-s, i) for s, i, same in scored if not same and settings.floor_percent * positive <= -100 * s <= 100 * positive]
            out |= {(anchor, p, rank, i, positive, s) for rank, (s, i) in enumerate(fitting[: settings.negatives], 1)}
    return out


@pytest.mark.parametrize("length", [3, 20])
def test_negatives_equal_brute_force(spark, length):
    rows, table = made_up_vectors(600, length)
    zero = (604, [0.0] * length, 1)
    found = hard_negatives(spark.createDataFrame(table, SCHEMA).repartition(3), "vec_id % 9 = 0").collect()
    want = plain_negatives([*rows, zero], 9, MiningSettings())
    assert {tuple(r) for r in found} == want and len(found) == len(want) > 100


def test_threshold_index_misses_no_pair():
    chance = np.random.default_rng(5)
    for skew in (0, 1):
        vectors = np.floor(256 * chance.normal(size=(400, 21)) / np.arange(1, 22) ** skew)
        anchors = vectors[:30]
        scores = anchors @ vectors.T
        for share in (0.5, 0.9, 0.99):
            least = np.quantile(scores, share, axis=1).round()
            a, r, score = ThresholdIndex(vectors).pairs(anchors, least)
            assert set(zip(a, r, strict=True)) == set(zip(*np.nonzero(scores >= least[:, None]), strict=True))
            assert (score == scores[a, r]).all()


def test_empty_tables_and_lone_labels_give_nothing(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert nearest_vectors(none, "true").count() == 0 == hard_negatives(none, "true").count()
    lone = spark.createDataFrame([(1, [1.0, 0.0], 1), (2, [1.0, 0.5], 2)], "vec_id bigint, embedding array<double>, label int")
    assert hard_negatives(lone, "true").count() == 0
    assert [(r.query_id, r.vec_id) for r in nearest_vectors(lone, "vec_id = 1").collect()] == [(1, 2)]
