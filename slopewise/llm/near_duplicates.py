"""Near-duplicate documents by an LSH forest over MinHash signatures.

1. Documents with equal shingle sets collapse to one representative.
2. Each representative has a signature of MinHash bytes. The same signature,
   read from several places on, sorts the corpus in several orders. Documents
   next to each other in an order share the longest prefix there is in that
   region, however deep: sparse regions pair at a short common prefix, dense
   ones at a long one. Neighbours whose signatures agree enough are linked
   loosely, and loosely linked documents form a family.
3. Inside a family, whole shingle sets are compared, and exact links decide.

A family too large for one task is cut into blocks, and every pair of blocks
becomes a task, so no link is lost and memory stays bounded."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.llm.components import connected_components, saved
from slopewise.llm.corpus import per_text, read_documents
from slopewise.llm.packets import whole_groups
from slopewise.llm.textarrays import Texts, mix, shingle_hashes, text_slices

_U64 = np.uint64


@dataclass(frozen=True)
class ForestSettings:
    """`values` MinHash bytes, sorted in `values / turn` orders; `loose` is the
    least agreement of neighbours, well below `similarity` since signatures
    only estimate it. `cell_shingles` bounds what one exact task holds."""

    shingle: int = 5
    similarity: int = 80
    values: int = 64
    turn: int = 4
    loose: float = 0.6
    reach: int = 2
    cell_shingles: int = 2_000_000


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted by text: (hashes, owners).

    A text with fewer words than a shingle has its whole word sequence as one."""
    starts, ends = texts.words()
    words = mix(texts.hashes(lower=True).runs(starts, ends))
    owner = texts.text_of(starts)
    hashes, first = shingle_hashes(words, owner, size)
    owners = owner[first]
    counts = np.bincount(owner, minlength=len(texts))
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        begins = np.searchsorted(owner, short)
        whole = [_sequence(words[b : b + counts[t]]) for b, t in zip(begins, short, strict=True)]
        hashes, owners = np.concatenate([hashes, np.array(whole, dtype=_U64)]), np.concatenate([owners, short])
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[new], owners[new]


def _sequence(words: np.ndarray) -> np.uint64:
    total = np.full(1, len(words), _U64)
    for word in words:
        total = mix(total + word)
    return total[0]


def signatures(docs: DataFrame, settings: ForestSettings) -> DataFrame:
    """doc_id, n_shingles, a digest of the shingle set in two halves, and the signature."""
    factors = mix(np.arange(1, settings.values + 1, dtype=_U64)) | _U64(1)

    def compute(texts: Texts) -> list:
        hashes, owners = shingle_sets(texts, settings.shingle)
        counts = np.bincount(owners, minlength=len(texts))
        filled = np.flatnonzero(counts)
        begins = np.searchsorted(owners, filled)
        digest = np.zeros((2, len(texts)), _U64)
        lowest = np.zeros((len(texts), settings.values), np.uint8)
        if len(filled):
            for half in range(2):
                digest[half, filled] = np.add.reduceat(mix(hashes + _U64(half + 1)), begins)
            for i, factor in enumerate(factors):
                lowest[filled, i] = mix(np.minimum.reduceat(hashes * factor, begins)) & _U64(255)
        return [counts.astype(np.int64), digest[0].view(np.int64), digest[1].view(np.int64), pa.array([x.tobytes() for x in lowest], pa.binary())]

    return per_text(docs, "n_shingles bigint, digest_a bigint, digest_b bigint, signature binary", compute)


def forest_neighbours(representatives: DataFrame, settings: ForestSettings) -> DataFrame:
    """Loose links (a, b) between neighbours in every order of the forest.

    The orders are sorted across the cluster by range, so a dense region
    spreads over as many tasks as it needs."""
    orders = settings.values // settings.turn
    turned = F.expr(f"concat(substring(signature, tree * {settings.turn} + 1), substring(signature, 1, tree * {settings.turn}))")

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            old = len(kept) if kept is not None else 0
            table = pa.concat_tables([kept, table]) if old else table
            tree, ids = table["tree"].to_numpy(), table["doc_id"].to_numpy()
            values = np.frombuffer(b"".join(table["turned"].to_pylist()), np.uint8).reshape(len(table), settings.values)
            for step in range(1, settings.reach + 1):
                first = np.arange(max(0, old - step), len(table) - step)
                agree = (values[first] == values[first + step]).mean(axis=1)
                close = first[(agree >= settings.loose) & (tree[first] == tree[first + step])]
                yield pa.RecordBatch.from_arrays([pa.array(ids[close]), pa.array(ids[close + step])], ["a", "b"])
            kept = table.slice(max(0, len(table) - settings.reach))

    return (
        representatives.select("doc_id", "signature", F.explode(F.sequence(F.lit(0), F.lit(orders - 1))).alias("tree"))
        .select("tree", turned.alias("turned"), "doc_id")
        .repartitionByRange("tree", "turned", "doc_id")
        .sortWithinPartitions("tree", "turned", "doc_id")
        .mapInArrow(pairs, "a bigint, b bigint")
    )


def linked_components(shingles: np.ndarray, owners: np.ndarray, count: int, similarity: int) -> np.ndarray:
    """Component number of each of `count` sets, linked where 100 * |A and B| >= similarity * |A or B|.

    Breadth first: each visited set counts its common shingles with all sets
    not yet visited, so exact links are found without comparing all pairs."""
    sizes = np.bincount(owners, minlength=count)
    component = np.full(count, -1)
    _, names = np.unique(shingles, return_inverse=True)
    bounds = np.searchsorted(owners, np.arange(count + 1))

    def postings(open_sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        use = np.flatnonzero(open_sets[owners])
        order = use[np.argsort(names[use], kind="stable")]
        return owners[order], np.searchsorted(names[order], np.arange(names.max(initial=-1) + 2))

    open_sets = np.ones(count, bool)
    holders, edges = postings(open_sets)
    indexed = left = count
    for seed in range(count):
        if component[seed] >= 0:
            continue
        component[seed], open_sets[seed] = seed, False
        left -= 1
        queue = [seed]
        while queue and left:
            if 2 * left < indexed:
                holders, edges = postings(open_sets)
                indexed = left
            at = queue.pop()
            own = names[bounds[at] : bounds[at + 1]]
            lengths = edges[own + 1] - edges[own]
            places = np.repeat(edges[own] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
            common = np.bincount(holders[places], minlength=count)
            near = np.flatnonzero(open_sets & (common > 0) & (100 * common >= similarity * (sizes + sizes[at] - common)))
            component[near], open_sets[near] = seed, False
            left -= len(near)
            queue.extend(near.tolist())
    return component


def exact_links(members: DataFrame, settings: ForestSettings) -> DataFrame:
    """(a, b) from each document to the first one of its exactly linked group; `members` has cell, doc_id, text."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            ids, cells = table["doc_id"].to_numpy(), table["cell"].to_numpy()
            parts = [(h, o + t.first) for t in text_slices(table["text"]) for h, o in [shingle_sets(t, settings.shingle)]]
            hashes, owners = (np.concatenate([p[i] for p in parts]) for i in range(2))
            edges = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1], [True]]))
            roots = np.arange(len(ids))
            for start, end in zip(edges[:-1], edges[1:], strict=True):
                low, high = np.searchsorted(owners, [start, end])
                roots[start:end] = start + linked_components(hashes[low:high], owners[low:high] - start, end - start, settings.similarity)
            linked = np.flatnonzero(roots != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[roots[linked]])], ["a", "b"])

    return members.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, settings: ForestSettings | None = None) -> DataFrame:
    """Groups of near-duplicate documents: doc_id, n_shingles, component_id, kept.

    Two documents are linked if their sets of distinct lower-cased word
    shingles have a Jaccard similarity of at least `similarity` per cent.
    `component_id` is the smallest doc_id that a document reaches over links,
    and `kept` marks that document. A document without words is linked with
    nothing. Rows that repeat a doc_id come out once each."""
    settings = settings or ForestSettings()
    found = saved(signatures(docs, settings))
    digest = ["n_shingles", "digest_a", "digest_b"]
    copies = found.where("n_shingles > 0").groupBy(digest).agg(F.min("doc_id").alias("first"), F.first("signature").alias("signature"))
    copies = saved(copies.where("first is not null"))
    families = saved(connected_components(forest_neighbours(copies.withColumnRenamed("first", "doc_id"), settings)))
    sized = families.join(copies.select(F.col("first").alias("node"), "n_shingles"), "node")
    blocks = F.ceil(F.sum("n_shingles") / (settings.cell_shingles // 2))
    blocks = saved(sized.groupBy("component").agg(F.when(F.sum("n_shingles") <= settings.cell_shingles, 1).otherwise(blocks).alias("blocks")))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    members = (
        families.join(blocks, "component")
        .select(F.col("node").alias("doc_id"), "component", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other"))
        .select("doc_id", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("cell"))
    )
    links = saved(exact_links(docs.select("doc_id", "text").join(members, "doc_id").select("cell", "doc_id", "text"), settings))
    if blocks.where("blocks > 1").isEmpty():
        smallest = links.groupBy("b").agg(F.min("a").alias("least"))
        groups = links.join(smallest, "b").select(F.col("a").alias("first"), F.least("least", "b").alias("component"))
        groups = groups.unionAll(smallest.select(F.col("b").alias("first"), F.least("least", "b").alias("component")))
    else:
        groups = connected_components(links).withColumnRenamed("node", "first")
    of_copies = copies.join(groups, "first", "left").select(*digest, F.coalesce("component", "first").alias("component_id"))
    return found.join(of_copies, digest, "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates(read_documents(spark, tables_dir), ForestSettings(shingle=4))
