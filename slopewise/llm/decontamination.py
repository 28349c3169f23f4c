"""Finding passages of an evaluation benchmark inside the corpus.

Every item is held against document windows of the item's own length in
words. A window's SimHash is compared with the items' through a multi-index:
a fingerprint is cut into four blocks, and two fingerprints within 19 bits
must have a block within 4, so looking up every block finds all of them. The
exact similarity of the shingle counts then decides.

A window that shares no shingle with an item has similarity 0, so only
windows around a shared shingle are fingerprinted at all. An item with fewer
words than a shingle is one shingle of its own length."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.llm.corpus import id_type, read_documents
from slopewise.llm.textarrays import mix, shingle_hashes, text_slices

_U64 = np.uint64
BLOCKS, BLOCK_BITS, BLOCK_RADIUS = 4, 16, 4
RADIUS = BLOCKS * (BLOCK_RADIUS + 1) - 1
_SIEVE_BITS = 22
#: Shingles of the windows fingerprinted at a time, which bounds memory for items of any length.
WINDOW_SHINGLES = 1 << 17


def fingerprints(shingles: np.ndarray) -> np.ndarray:
    """SimHash of each row of shingle hashes; a repeated shingle weighs as often as it occurs."""
    rows, width = shingles.shape
    bits = np.unpackbits(np.ascontiguousarray(shingles).view(np.uint8).reshape(rows, width, 8), axis=2)
    return np.packbits(2 * bits.sum(axis=1, dtype=np.int32) > width, axis=1).view(_U64).ravel()


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shingles in common over shingles in either, counting repetitions."""
    names, counts = np.unique(np.concatenate([a, b]), return_counts=True)
    in_a = np.bincount(np.searchsorted(names, a), minlength=len(names))
    in_b = counts - in_a
    return float(np.minimum(in_a, in_b).sum() / np.maximum(in_a, in_b).sum())


class BenchmarkIndex:
    """Shingles and fingerprints of a bounded number of items, grouped by item length.

    It holds the items of `shingle` words or more, or, if `whole`, of exactly so many."""

    def __init__(self, ids: list, texts: list[str], shingle: int, whole: bool = False):
        self.shingle = shingle
        self.items: list[tuple[object, int, np.ndarray]] = []
        for slice_ in text_slices(pa.array(texts, pa.string())):
            starts, ends = slice_.words()
            words, owner = mix(slice_.hashes(lower=True).runs(starts, ends)), slice_.text_of(starts)
            for i in range(len(slice_)):
                own = words[owner == i]
                if len(own) == shingle or len(own) > shingle and not whole:
                    self.items.append((ids[slice_.first + i], len(own), shingle_hashes(own, np.zeros(len(own), int), shingle)[0]))
        pairs = [(hash_, length) for _, length, hashes in self.items for hash_ in np.unique(hashes).tolist()]
        pairs = np.unique(np.array(pairs, dtype=_U64).reshape(-1, 2), axis=0)
        self.known, self.lengths = pairs[:, 0], pairs[:, 1].astype(np.int64)
        self.sieve = np.zeros(1 << _SIEVE_BITS, bool)
        self.sieve[self.known >> _U64(64 - _SIEVE_BITS)] = True
        self.prints = np.array([fingerprints(hashes[None])[0] for *_, hashes in self.items], dtype=_U64)
        ball = [sum(1 << b for b in bits) for r in range(BLOCK_RADIUS + 1) for bits in combinations(range(BLOCK_BITS), r)]
        self.ball = np.array(ball, dtype=np.uint16)
        self.tables: dict[int, tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]] = {}

    def table(self, length: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """For each block, items of one length listed under every block value within the block radius."""
        if length not in self.tables:
            members = np.array([i for i, item in enumerate(self.items) if item[1] == length])
            blocks = []
            for values in self.prints[members].view(np.uint16).reshape(-1, BLOCKS).T:
                near = (values[:, None] ^ self.ball[None]).ravel()
                order = np.argsort(near, kind="stable")
                bounds = np.searchsorted(near[order], np.arange((1 << BLOCK_BITS) + 1))
                blocks.append((bounds, members[order // len(self.ball)]))
            self.tables[length] = members, blocks
        return self.tables[length]

    def hits(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of shingles that some item has, each with every length of such items."""
        at = np.flatnonzero(self.sieve[hashes >> _U64(64 - _SIEVE_BITS)])
        low = np.searchsorted(self.known, hashes[at], side="left")
        count = np.searchsorted(self.known, hashes[at], side="right") - low
        places = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
        return np.repeat(at, count), self.lengths[places]

    def matches(self, window_prints: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """(window, item) pairs whose fingerprints differ in at most RADIUS bits."""
        _, blocks = self.table(length)
        found = []
        for values, (bounds, members) in zip(window_prints.view(np.uint16).reshape(-1, BLOCKS).T, blocks, strict=True):
            low, count = bounds[values], bounds[values.astype(np.int64) + 1] - bounds[values]
            places = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
            found.append(np.stack([np.repeat(np.arange(len(values)), count), members[places]], axis=1))
        window, item = np.unique(np.concatenate(found), axis=0).T
        near = np.bitwise_count(window_prints[window] ^ self.prints[item]) <= RADIUS
        return window[near], item[near]


def windows_around(places: np.ndarray, width: int, last: int) -> np.ndarray:
    """Starts, up to `last`, of the windows that hold any of `places`, or lie nearest to it."""
    opened = np.bincount(np.clip(places - width + 1, 0, last), minlength=last + 2)
    closed = np.bincount(np.clip(places, 0, last) + 1, minlength=last + 2)
    return np.flatnonzero(np.cumsum(opened - closed) > 0)


def leaks_in_text(index: BenchmarkIndex, hashes: np.ndarray, least: float) -> dict[int, tuple[float, int]]:
    """Best similarity and first word of the best window, for each item found in one text."""
    best: dict[int, tuple[float, int]] = {}
    at, lengths = index.hits(hashes)
    for length in np.unique(lengths).tolist():
        width = length - index.shingle + 1
        if len(hashes) < width:
            starts, width = np.zeros(1, np.int64), len(hashes)
        else:
            starts = windows_around(at[lengths == length], width, len(hashes) - width)
        if width == 1:
            starts = np.sort(starts[np.unique(hashes[starts], return_index=True)[1]])
        step = max(1, WINDOW_SHINGLES // width)
        for low in range(0, len(starts), step):
            part = starts[low : low + step]
            windows = hashes[part[:, None] + np.arange(width)[None]]
            for window, item in zip(*index.matches(fingerprints(windows), length), strict=True):
                alike = similarity(windows[window], index.items[item][2])
                if alike >= least and alike > best.get(item, (0.0, 0))[0]:
                    best[item] = alike, int(part[window])
    return best


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, shingle: int = 5, least: float = 0.8, block: int = 2000, least_words: int = 1) -> DataFrame:
    """(doc_id, item_id, similarity, first_word): benchmark items found in documents.

    Items are taken in blocks of fixed size, each held against the whole
    corpus. An item of fewer words than a shingle is found where its words
    stand in a row; `least_words`, at most
    `shingle`, leaves out shorter items. Items or documents
    without words match nothing. Items with equal text are each reported, and
    so are repeated documents; of equally similar windows, the first counts."""
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {id_type(docs)}, item_id {item_type}, similarity double, first_word bigint"
    arrow_id, arrow_item = (pa.int64() if t == "bigint" else pa.int32() if t == "int" else pa.string() for t in (id_type(docs), item_type))
    context, found = docs.sparkSession.sparkContext, None
    pending: list = []

    def search(items: list) -> DataFrame:
        shared = context.broadcast(([i for i, _ in items], [t for _, t in items]))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sizes = range(min(least_words, shingle), shingle + 1)
            indexes = [index for size in sizes if (index := BenchmarkIndex(*shared.value, size, whole=size < shingle)).items]
            for batch in batches:
                rows = []
                for texts in text_slices(batch.column(1)):
                    starts, ends = texts.words()
                    owner = texts.text_of(starts)
                    words = mix(texts.hashes(lower=True).runs(starts, ends))
                    for index in indexes:
                        hashes, first = shingle_hashes(words, owner, index.shingle)
                        owners = owner[first]
                        for text in np.unique(owners[index.hits(hashes)[0]]).tolist():
                            low, high = np.searchsorted(owners, [text, text + 1])
                            doc = batch.column(0)[texts.first + text].as_py()
                            rows += [(doc, index.items[i][0], alike, word) for i, (alike, word) in sorted(leaks_in_text(index, hashes[low:high], least).items())]
                columns = list(zip(*rows, strict=True)) or [[], [], [], []]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (arrow_id, arrow_item, pa.float64(), pa.int64()), strict=True)], ["doc_id", "item_id", "similarity", "first_word"])

        return docs.select("doc_id", "text").mapInArrow(run, schema)

    for row in benchmark.select("item_id", "text").where(F.col("text").isNotNull()).toLocalIterator():
        pending.append((row.item_id, row.text))
        if len(pending) == block:
            found = search(pending) if found is None else found.unionAll(search(pending))
            pending = []
    if pending or found is None:
        found = search(pending) if found is None else found.unionAll(search(pending))
    return found


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, and which item it is."""
    return benchmark_leaks(read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
