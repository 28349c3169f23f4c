"""Odd rows in every corpus operator, and the corpus pipeline stage by stage."""

from __future__ import annotations

import os
import tempfile

import pytest

import corpus_pipeline
from slopewise.llm import  line_duplicates, near_duplicates, personal_data
from slopewise.llm.components import saved
from slopewise.llm.corpus import read_documents
from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up rows: repeated ones, one id with two texts, nulls in every column, a very long text."""
    long_text = " ".join(f"word{i * i % 9973}" for i in range(120_000))
    rows = [(1, "the same row twice over and over", "en", "a"), (1, "the same row twice over and over", "en", "a"), (2, "one id", "en", "a"),
            (2, "but another text with more words", None, "b"), (None, "a text without an id", "en", None), (None, None, None, None),
            (3, long_text, "en", "a"), (4, "", "xx", ""), (5, "\n\n\n", "xx", "b")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").repartition(2)


def test_rows_that_share_an_id_keep_their_lines(spark):
    """Made-up rows: one twice, and two texts under one id whose lines meet at other places."""
    a, b, c, d = (" ".join(f"{word}{i}" for i in range(9)) for word in ("alpha", "bravo", "cedar", "delta"))
    near = a[:-1] + "x"
    texts = [(1, f"{a}\n{b}"), (1, f"{a}\n{b}"), (2, f"{c}\n{a}"), (2, f"{near}\n{d}"), (3, f"{d}\nnew")]
    want = sorted([(1, f"{a}\n{b}"), (1, f"{a}\n{b}"), (2, c), (2, d), (3, "new")])
    for parts in (1, 5):
        docs = spark.createDataFrame(spark.sparkContext.parallelize(texts, parts), "doc_id bigint, text string")
        assert sorted(map(tuple, line_duplicates.remove_duplicate_lines(docs).collect())) == want


def test_stages_drop_what_they_should_and_keep_the_rest(spark):
    source = tables_dir("sf0.001")
    docs, benchmark = read_documents(spark, source), spark.read.parquet(f"{source}/benchmark.parquet")
    first = docs.where("length(text) > 600").orderBy("doc_id").first().asDict()
    item = next(r.text for r in benchmark.orderBy("item_id").collect() if r.text and len(r.text.split()) > 12)
    top = docs.agg({"doc_id": "max"}).first()[0]
    flat = first["text"].replace("\n", " ")
    # Made-up documents: a near copy in one line, a benchmark item within other words, and one without letters.
    planted = [first | {"doc_id": top + i, "text": text} for i, text in enumerate([flat + " again", f"we saw {item} today", "12 34"], 1)]
    kept = docs.unionByName(spark.createDataFrame(planted, docs.schema))
    before = kept.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = saved(stage(spark, kept, source))
        assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert not {top + 1, top + 2, top + 3} & set(ids) and first["doc_id"] in ids
    assert len(set(ids)) == len(ids) > before / 2
    assert 0 < corpus_pipeline.STAGES[-1][1](spark, kept, source).count()


def test_pipeline_of_an_empty_table_is_empty(spark):
    folder = tempfile.mkdtemp(prefix="slopewise-corpus-")
    for table in ("documents", "benchmark"):
        spark.read.parquet(os.path.join(tables_dir("sf0.001"), f"{table}.parquet")).where("false").write.parquet(f"{folder}/{table}.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_patterned_lines_that_differ_both_stay(spark):
    """Two lines whose polynomial hashes modulo a power of two are equal for every base."""
    bits = [bin(i).count("1") % 2 for i in range(1024)]
    lines = ["".join("ab"[b ^ turned] for b in bits) for turned in (0, 1)]
    docs = spark.createDataFrame([(1, lines[0]), (2, lines[1]), (3, lines[0])], "doc_id bigint, text string")
    assert sorted(map(tuple, line_duplicates.remove_duplicate_lines(docs).collect())) == [(1, lines[0]), (2, lines[1]), (3, "")]
