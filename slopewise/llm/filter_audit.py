"""How document filters interact: what each of them removes, in every order.

Four of the five filters look at one text alone. The fifth, exact repeats, needs
the whole corpus. A counting Bloom filter of all texts clears those that surely
occur once, so only possible repeats are shuffled and compared in full. After
that a document is five bits, and every order of the filters follows from
counts of equal bit masks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.llm.components import saved
from slopewise.llm.corpus import read_documents
from slopewise.llm.textarrays import mix

FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
SLICE_COUNTERS = 1 << 18


@dataclass(frozen=True)
class SketchSettings:
    """`counters_per_text` counters for each text, at most `most_counters` in all.

    The sketch reaches the executors as one bit per counter, so 16 MB at most.
    A corpus that needs more counters has more unique texts compared in full;
    the result is the same."""

    counters_per_text: int = 8
    most_counters: int = 1 << 27
    slots: int = 3


def text_failures(docs: DataFrame) -> DataFrame:
    """doc_id, part, the text's hash, and a mask of the filters A to D that it fails."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    fails = [
        F.col("n_words") < 50,
        100 * F.col("n_distinct") < 65 * F.col("n_words"),
        100 * F.char_length(F.regexp_replace("body", "[^A-Z]+", "")) > 5 * F.char_length("body"),
        F.col("body").rlike(r"[#$%&*|]"),
    ]
    mask = sum((F.when(failed, 1 << bit).otherwise(0) for bit, failed in enumerate(fails)), F.lit(0))
    return (
        docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("body"), words.alias("words"))
        .select("doc_id", "part", "body", F.size("words").alias("n_words"), F.size(F.array_distinct("words")).alias("n_distinct"))
        .select("doc_id", "part", F.xxhash64("body").alias("hash"), mask.alias("mask"))
    )


def _slots(hashes: np.ndarray, settings: SketchSettings, counters: int) -> list[np.ndarray]:
    return [(mix(hashes.view(np.uint64) + np.uint64(i)) % np.uint64(counters)).astype(np.int64) for i in range(settings.slots)]


def repeat_sketch(hashes: DataFrame, settings: SketchSettings) -> np.ndarray:
    """One bit per counter of a counting Bloom filter: whether it was hit twice or more.

    Every task counts its own hashes up to two; the tasks' counters are added
    slice by slice in Spark, and only the final bits come to the driver."""
    wanted = min(settings.most_counters, settings.counters_per_text * hashes.count())
    counters = SLICE_COUNTERS * max(1, -(-wanted // SLICE_COUNTERS))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(counters, bool), np.zeros(counters, bool)
        for batch in batches:
            hit, times = np.unique(np.concatenate(_slots(batch.column(0).to_numpy(), settings, counters)), return_counts=True)
            twice[hit] |= once[hit] | (times > 1)
            once[hit] = True
        for i, start in enumerate(range(0, counters, SLICE_COUNTERS)):
            part = slice(start, start + SLICE_COUNTERS)
            if once[part].any():
                bits = [[np.packbits(x[part]).tobytes()] for x in (once, twice)]
                yield pa.RecordBatch.from_arrays([pa.array([i]), *(pa.array(b, pa.binary()) for b in bits)], ["slice", "once", "twice"])

    def add(table: pa.Table) -> pa.Table:
        once = twice = np.zeros(SLICE_COUNTERS // 8, np.uint8)
        for a, b in zip(table["once"], table["twice"], strict=True):
            hit = np.frombuffer(a.as_buffer(), np.uint8)
            twice = twice | np.frombuffer(b.as_buffer(), np.uint8) | (once & hit)
            once = once | hit
        return pa.table({"slice": table["slice"][:1], "twice": pa.array([twice.tobytes()], pa.binary())})

    parts = hashes.mapInArrow(count, "slice bigint, once binary, twice binary").groupBy("slice").applyInArrow(add, "slice bigint, twice binary")
    bits = np.zeros((counters // SLICE_COUNTERS, SLICE_COUNTERS // 8), np.uint8)
    for row in parts.toLocalIterator():
        bits[row.slice] = np.frombuffer(row.twice, np.uint8)
    return bits.ravel()


def first_of_repeats(docs: DataFrame, hashes: DataFrame, settings: SketchSettings) -> tuple[DataFrame, F.udf]:
    """(doc_id, hash) of the first document of each text that may occur twice, and the test for such hashes."""
    sketch = docs.sparkSession.sparkContext.broadcast(repeat_sketch(hashes, settings))

    @F.pandas_udf("boolean")
    def may_repeat(found: pd.Series) -> pd.Series:
        bits = sketch.value
        slots = _slots(found.to_numpy(), settings, 8 * len(bits))
        return pd.Series(np.logical_and.reduce([(bits[s >> 3] >> (7 - (s & 7)).astype(np.uint8)) & 1 == 1 for s in slots]))

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("body")).where(may_repeat(F.xxhash64("body")))
    firsts = texts.groupBy("body").agg(F.min("doc_id").alias("doc_id")).select("doc_id", F.xxhash64("body").alias("hash"))
    return firsts, may_repeat


def failure_masks(docs: DataFrame, settings: SketchSettings | None = None) -> DataFrame:
    """doc_id, part and the mask of all filters that each document fails."""
    settings = settings or SketchSettings()
    found = saved(text_failures(docs))
    firsts, may_repeat = first_of_repeats(docs, found.select("hash"), settings)
    found = found.withColumn("repeats", may_repeat("hash"))
    first = firsts.distinct().withColumn("is_first", F.lit(True))
    possible = found.where("repeats and doc_id is not null").join(first, ["doc_id", "hash"], "left")
    repeated = possible.select("doc_id", "part", (F.col("mask") + F.when(F.col("is_first").isNull(), REPEATED).otherwise(0)).alias("mask"))
    return found.where("not repeats or doc_id is null").select("doc_id", "part", "mask").unionAll(repeated)


def order_steps() -> list[tuple[str, int, int, int]]:
    """Every step of every order: the order, the step, its filter's bit, the bits before it."""
    return [
        ("".join(order), step + 1, 1 << FILTERS.index(order[step]), sum(1 << FILTERS.index(x) for x in order[:step]))
        for order in permutations(FILTERS)
        for step in range(len(FILTERS))
    ]


def filter_interactions(docs: DataFrame, labels: DataFrame, settings: SketchSettings | None = None) -> DataFrame:
    """What each filter removes from each source, for every order of the five filters.

    A: under 50 words. B: under 65 % of the words are different. C: over 5 % of
    the characters are capitals. D: a character of `#$%&*|`. E: the text of a
    document with a smaller doc_id. One row per part (the source, empty if
    null), filter_order and step, zeros included: documents kept after the
    step, removed by it, redundant (fail it, but were removed before),
    unique_fails (fail nothing else), good_lost and toxic_lost (removed here,
    with that label), and shapley, what its filter removes summed over all
    orders.

    A null text is an empty one. Every row counts, repeated ones too; rows
    with one doc_id do not repeat each other, and a row without a doc_id
    repeats none. Repeated labels count once. No documents, no rows."""
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    masks = failure_masks(docs, settings).join(marks, "doc_id", "left")
    counts = masks.groupBy("part", "mask").agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    steps = order_steps()
    turns = F.array(*(F.struct(F.lit(own).alias("own"), F.lit(before).alias("before")) for own, before in sorted({s[2:] for s in steps})))
    fails, gone = F.expr("mask & own != 0"), F.expr("mask & before != 0")

    def total(rows: F.Column, column: str = "n") -> F.Column:
        return F.sum(F.when(rows, F.col(column)).otherwise(0))

    per_turn = (
        counts.select("*", F.inline(turns))
        .groupBy("part", "own", "before")
        .agg(
            total(~fails & ~gone).alias("kept"),
            total(fails & ~gone).alias("removed"),
            total(fails & gone).alias("redundant"),
            total(F.col("mask") == F.col("own")).alias("unique_fails"),
            total(fails & ~gone, "good").alias("good_lost"),
            total(fails & ~gone, "toxic").alias("toxic_lost"),
            # Of all orders, one in as many as the document fails filters puts this one first.
            F.sum(F.when(fails, F.expr("n * cast(120 / bit_count(mask) as bigint)")).otherwise(0)).alias("shapley"),
        )
    )
    orders = docs.sparkSession.createDataFrame(steps, "filter_order string, step int, own int, before int")
    return per_turn.join(F.broadcast(orders), ["own", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The interaction of five filters over all documents, per source."""
    return filter_interactions(read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"))
