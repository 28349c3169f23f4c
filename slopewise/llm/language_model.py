"""Scoring texts with a hashed maximum-entropy language model.

The probability of a word is the probability of its class, given the words
before it, times its share of that class. Classes are the most frequent words,
each on its own, and groups of all other words by their ending. The class
model is a softmax over hashed features of the context: the last word, the
last two, and the last but one. It is trained by gradient updates that tasks
compute on their parts of the corpus and Spark averages.

Word counts cover all training documents. Frequent words are few by
definition (no more than `frequent` words can each make up 1/`frequent` of the
corpus), so every task knows their counts. All other words are listed once per
document and joined with their counts; none of them is common enough to be a
hot key."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.llm.components import saved
from slopewise.llm.corpus import id_type, read_documents
from slopewise.llm.language import held_out
from slopewise.llm.packets import bucket_count, by_bucket, each_group, pack, unpack
from slopewise.llm.textarrays import Texts, mix, text_slices

_U64 = np.uint64
END = _U64(0x656E64)
#: Packed word counts: hash, count, ending.
COUNTS = ("u8", "i8", "u1")


@dataclass(frozen=True)
class ModelSettings:
    """`single` words have a class of their own, the rest share `endings`
    classes. Training takes the corpus in `rounds` parts, one update each."""

    single: int = 32
    endings: int = 32
    feature_bits: int = 13
    rounds: int = 3
    batch: int = 1 << 14
    rate: float = 1.0
    frequent: int = 1 << 16

    @property
    def classes(self) -> int:
        return self.single + self.endings


def token_stream(texts: Texts, endings: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, text, ending) of all tokens: the lower-cased words of each text, then its end."""
    starts, ends = texts.words()
    owner = texts.text_of(starts)
    words = mix(texts.hashes(lower=True).runs(starts, ends))
    places = np.arange(len(words)) + owner
    hashes = np.full(len(words) + len(texts), END, _U64)
    hashes[places] = words
    text = np.zeros(len(hashes), np.int64)
    text[places] = owner
    last = np.cumsum(np.bincount(owner, minlength=len(texts)) + 1) - 1
    text[last] = np.arange(len(texts))
    tail = texts.data[ends - 1].astype(np.uint32) * np.uint32(31) + texts.data[np.maximum(ends - 2, starts)]
    ending = np.zeros(len(hashes), np.uint8)
    ending[places] = (tail * np.uint32(2654435761) >> np.uint32(16)) % np.uint32(endings)
    return hashes, text, ending


def context_features(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Three hashed features of what stands before each token; before a text's first word stands an end."""
    one = np.concatenate([[END], hashes[:-1]])
    two = np.where(one == END, END, np.concatenate([[END, END], hashes[:-2]])[: len(hashes)])
    mixed = [mix(one + _U64(1)), mix(mix(one + _U64(2)) + two), mix(two + _U64(3))]
    return np.stack([(x >> _U64(64 - bits)).astype(np.int64) for x in mixed], axis=1)


class KnownWords:
    """Counts and classes of the frequent words, looked up by array."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, single: int):
        order = np.argsort(words)
        self.words, self.counts = words[order], counts[order]
        top = np.lexsort((self.words, -self.counts))[:single]
        self.classes = np.full(len(words), -1)
        self.classes[top] = np.arange(len(top))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(count, own class) of each token; 0 and -1 if it is not a frequent word."""
        if not len(self.words):
            return np.zeros(len(hashes), np.int64), np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        hit = self.words[at] == hashes
        return np.where(hit, self.counts[at], 0), np.where(hit, self.classes[at], -1)


def class_probabilities(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    odds = np.empty((len(features), weights.shape[1]), weights.dtype)
    # Short slices stay in the processor's cache from the first step to the last.
    for low in range(0, len(features), 1 << 11):
        part = odds[low : low + (1 << 11)]
        one, two, three = features[low : low + (1 << 11)].T
        np.take(weights, one, axis=0, out=part, mode="clip")
        part += weights.take(two, axis=0)
        part += weights.take(three, axis=0)
        part -= part.max(axis=1, keepdims=True)
        np.exp(part, out=part)
        part /= part.sum(axis=1, keepdims=True)
    return odds


def sums_by_feature(rows: np.ndarray, column: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(feature, count, sum of its `rows`) of every feature in `column`."""
    order = np.argsort(column, kind="stable")
    column = column.take(order)
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(column)), bool), column[1:] != column[:-1]]))
    count = np.diff(np.append(first, len(column)))
    # The most frequent come first: those that occur once more are then always a front part.
    by_count = np.argsort(-count, kind="stable")
    first, count = first.take(by_count), count.take(by_count)
    total = rows.take(order.take(first), axis=0)
    turn, left = 1, int(np.count_nonzero(count > 1))
    while left > 64:
        total[:left] += rows.take(order.take(first[:left] + turn), axis=0)
        turn += 1
        left = int(np.count_nonzero(count[:left] > turn))
    for i in range(left):
        total[i] += rows.take(order[first[i] + turn : first[i] + count[i]], axis=0).sum(axis=0)
    return column.take(first), count, total


def gradient_step(weights: np.ndarray, features: np.ndarray, classes: np.ndarray, rate: float) -> None:
    """One update from a batch of tokens; a feature moves by the mean error where it occurs."""
    error = class_probabilities(weights, features)
    error[np.arange(len(classes)), classes] -= 1
    # Features are few, so that short integers hold them, which numpy sorts by digits.
    for column in features.T.astype(np.min_scalar_type(len(weights) - 1)):
        used, count, total = sums_by_feature(error, column)
        total *= (rate / (count + 4.0)).astype(np.float32)[:, None]
        weights[used] = weights.take(used, axis=0) - total


def count_words(docs: DataFrame, settings: ModelSettings, buckets: int) -> DataFrame:
    """Packed counts of all words of `docs`, one row per bucket of word hashes.

    Returns (bucket, data, tokens, endings): `endings` counts the tokens and
    the different words of each ending."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[list[np.ndarray]] = []

        def merged() -> list[np.ndarray]:
            words, counts, ending = (np.concatenate(x) for x in zip(*parts, strict=True))
            found, first, at = np.unique(words, return_index=True, return_inverse=True)
            return [found, np.bincount(at, weights=counts).astype(np.int64), ending[first]]

        for batch in batches:
            for texts in text_slices(batch.column(0)):
                hashes, _, ending = token_stream(texts, settings.endings)
                found, first, counts = np.unique(hashes, return_index=True, return_counts=True)
                parts.append([found, counts, ending[first]])
                if len(parts) == 64:
                    parts[:] = [merged()]
        if parts:
            words, counts, ending = merged()
            for bucket, i in by_bucket((words % _U64(buckets)).astype(np.int64)):
                yield pa.RecordBatch.from_arrays([pa.array([bucket]), pa.array([pack([words[i], counts[i], ending[i]], COUNTS)], pa.binary())], ["bucket", "data"])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in each_group(batches, "bucket"):
            parts = [unpack(x, COUNTS) for x in table["data"].to_pylist()]
            words, counts, ending = (np.concatenate(x) for x in zip(*parts, strict=True))
            found, first, at = np.unique(words, return_index=True, return_inverse=True)
            counts, ending = np.bincount(at, weights=counts).astype(np.int64), ending[first]
            by_ending = [np.bincount(ending, w, settings.endings).astype(np.int64).tolist() for w in (counts, np.ones(len(found)))]
            yield pa.RecordBatch.from_arrays(
                [table["bucket"][:1].combine_chunks(), pa.array([pack([found, counts, ending], COUNTS)], pa.binary()), pa.array([int(counts.sum())]), pa.array([sum(by_ending, [])])],
                ["bucket", "data", "tokens", "endings"],
            )

    sent = docs.select("text").mapInArrow(count, "bucket bigint, data binary")
    return saved(sent.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(total, "bucket bigint, data binary, tokens bigint, endings array<bigint>"))


def rare_words(counts: DataFrame, least: int) -> DataFrame:
    """(word, count) of all words that occur less than `least` times."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0).to_pylist():
                words, count, _ = unpack(data, COUNTS)
                use = count < least
                yield pa.RecordBatch.from_arrays([pa.array(words[use].view(np.int64)), pa.array(count[use])], ["word", "count"])

    return counts.select("data").mapInArrow(pick, "word bigint, count bigint")


def frequent_words(counts: DataFrame, least: int) -> list[np.ndarray]:
    """[hash, count, ending] of words that occur at least `least` times."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0).to_pylist():
                words, count, ending = unpack(data, COUNTS)
                use = count >= least
                yield pa.RecordBatch.from_arrays([pa.array([pack([words[use], count[use], ending[use]], COUNTS)], pa.binary())], ["data"])

    parts = [unpack(bytes(row.data), COUNTS) for row in counts.select("data").mapInArrow(pick, "data binary").toLocalIterator()]
    return [np.concatenate(x) for x in zip(*parts, strict=True)] if parts else [np.zeros(0, kind) for kind in COUNTS]


def train(docs: DataFrame, known: KnownWords, settings: ModelSettings) -> np.ndarray:
    """Class model weights from every document of `docs`, each used once.

    In each round, tasks start from the same weights, take gradient steps over
    their documents and return what they changed; the mean by tokens seen is
    the next model. The driver only ever holds one set of weights."""
    context = docs.sparkSession.sparkContext
    rows = 1 << settings.feature_bits
    weights = np.zeros((rows, settings.classes), np.float32)
    block = rows // 128
    part = F.pmod(F.xxhash64("doc_id", F.lit("training part")), F.lit(settings.rounds))
    for turn in range(settings.rounds):
        shared = context.broadcast((weights, known))

        def update(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            start, words = shared.value
            own, seen = start.copy(), np.zeros(rows, np.int64)
            for batch in batches:
                for texts in text_slices(batch.column(0)):
                    hashes, _, ending = token_stream(texts, settings.endings)
                    single = words.find(hashes)[1]
                    classes = np.where(single >= 0, single, settings.single + ending.astype(np.int64))
                    features = context_features(hashes, settings.feature_bits)
                    for low in range(0, len(hashes), settings.batch):
                        gradient_step(own, features[low : low + settings.batch], classes[low : low + settings.batch], settings.rate)
                    seen += np.bincount(features.ravel(), minlength=rows)
            if seen.any():
                change = ((own - start) * seen[:, None]).astype(np.float32)
                for i in range(0, rows, block):
                    yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([pack([change[i : i + block].ravel(), seen[i : i + block]], ("f4", "i8"))], pa.binary())], ["block", "data"])

        def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals: dict[int, list[np.ndarray]] = {}
            for batch in batches:
                for i, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                    change, seen = unpack(data, ("f4", "i8"))
                    sums = totals.setdefault(i, [np.zeros(len(change)), np.zeros(len(seen), np.int64)])
                    sums[0] += change
                    sums[1] += seen
            for i, (change, seen) in totals.items():
                mean = change.reshape(block, -1) / np.maximum(seen, 1)[:, None]
                yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([mean.astype(np.float32).tobytes()], pa.binary())], ["block", "data"])

        changes = docs.where(part == turn).select("text").mapInArrow(update, "block bigint, data binary")
        weights = weights.copy()
        for row in changes.repartition("block").mapInArrow(average, "block bigint, data binary").toLocalIterator():
            weights[row.block : row.block + block] += np.frombuffer(row.data, np.float32).reshape(block, -1)
    return weights


def score_texts(docs: DataFrame, learn_from: DataFrame, settings: ModelSettings | None = None) -> DataFrame:
    """Log10 probabilities of every text of `docs` under models of `learn_from`.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score (single words
    with add-one smoothing) and score (the model above). Every text ends with
    one end token; a null text has nothing else. Without training documents
    both models give every token the same probability. Rows that repeat a
    doc_id are scored each by its own text."""
    settings = settings or ModelSettings()
    counts = count_words(learn_from, settings, bucket_count(learn_from))
    tokens, by_ending, distinct = 0, np.zeros((2, settings.endings), np.int64), 0
    for row in counts.select("tokens", "endings").toLocalIterator():
        tokens += row.tokens
        by_ending += np.array(row.endings).reshape(2, -1)
    distinct = int(by_ending[1].sum())
    least = max(1, -(-tokens // settings.frequent))
    frequent = frequent_words(counts, least)
    known = KnownWords(frequent[0], frequent[1], settings.single)
    for i in np.flatnonzero(known.classes >= 0):
        ending = frequent[2][np.flatnonzero(frequent[0] == known.words[i])[0]]
        by_ending[:, ending] -= [known.counts[i], 1]
    weights = train(learn_from, known, settings)
    share = np.log10(by_ending[0] + by_ending[1] + 1.0)
    flat = np.log10(tokens + distinct + 1.0)
    shared = docs.sparkSession.sparkContext.broadcast((weights, known, share))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, known, share = shared.value
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                hashes, text, ending = token_stream(texts, settings.endings)
                count, single = known.find(hashes)
                classes = np.where(single >= 0, single, settings.single + ending.astype(np.int64))
                features = context_features(hashes, settings.feature_bits)
                chance = np.empty(len(hashes))
                for low in range(0, len(hashes), settings.batch):
                    part = slice(low, low + settings.batch)
                    chance[part] = class_probabilities(weights, features[part])[np.arange(len(classes[part])), classes[part]]
                found = np.log10(count + 1.0)
                inside = np.where(single >= 0, 0.0, found - share[ending])
                total = [np.bincount(text, w, len(texts)) for w in (None, count > 0, found, np.log10(np.maximum(chance, 1e-30)) + inside)]
                rows = number + np.arange(len(texts))
                number += len(texts)
                rare = np.flatnonzero(count == 0)
                rare = rare[np.lexsort((hashes[rare], text[rare]))]
                word, owner = hashes[rare], text[rare]
                first = np.flatnonzero(np.concatenate([np.ones(min(1, len(rare)), bool), (word[1:] != word[:-1]) | (owner[1:] != owner[:-1])]))
                edges = pa.array(np.searchsorted(owner[first], np.arange(len(texts) + 1)).astype(np.int32))
                lists = [word[first].view(np.int64), np.diff(np.append(first, len(rare)))]
                columns = [pa.array(rows), batch.column(0).slice(texts.first, len(texts)), *(pa.array(t.astype(np.int64)) for t in total[:2]), *map(pa.array, total[2:])]
                yield pa.RecordBatch.from_arrays([*columns, *(pa.ListArray.from_arrays(edges, pa.array(x)) for x in lists)], names)

    names = ["row", "doc_id", "n_tokens", "n_frequent", "base", "model", "word", "times"]
    kinds = ["bigint", id_type(docs), "bigint", "bigint", "double", "double", "array<bigint>", "array<bigint>"]
    scored = saved(docs.select("doc_id", "text").mapInArrow(score, ", ".join(map(" ".join, zip(names, kinds, strict=True)))))
    asked = scored.select("row", F.inline(F.arrays_zip("word", "times")))
    gains = asked.join(rare_words(counts, least), "word").groupBy("row").agg(
        F.sum("times").alias("n_rare"), F.sum(F.col("times") * F.log10(F.col("count") + 1.0)).alias("gain"))
    gain = F.coalesce("gain", F.lit(0.0))
    return scored.drop("word", "times").join(gains, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + gain - F.col("n_tokens") * F.lit(float(flat))).alias("base_score"),
        (F.col("model") + gain).alias("score"),
    )


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under models that learned from six sevenths of them."""
    docs = read_documents(spark, tables_dir)
    out = held_out(F.col("doc_id"), 7, 2)
    return score_texts(docs, docs.where(~out)).withColumn("held_out", out)
