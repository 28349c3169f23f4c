"""Approximate nearest neighbours over learned partitions.

The neighbour graph of a sample is cut into balanced parts with few edges
between them. A small classifier learns where the neighbours of a vector lie;
it files every row under its likeliest part and sends every query to as many
parts as the wanted recall takes. Within those parts the search is exact."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slopewise.llm.vector_blocks import block_rows, in_blocks, matrix, usable_vectors


@dataclass(frozen=True)
class SearchSettings:
    """`sample` rows at most fit the partitions; all rows are indexed.

    `recall` is the share of true neighbours that held-out rows of the sample
    must find; it sets how many parts a query visits."""

    nearest: int = 20
    recall: float = 0.96
    partitions: int = 32
    sample: int = 8192
    degree: int = 20
    steps: int = 300


def neighbour_graph(vectors: np.ndarray, degree: int) -> np.ndarray:
    """The `degree` nearest others of each vector, by inner product."""
    found = []
    for start in range(0, len(vectors), 256):
        scores = vectors[start : start + 256] @ vectors.T
        scores[np.arange(len(scores)), np.arange(start, start + len(scores))] = -np.inf
        found.append(np.argpartition(-scores, degree - 1, axis=1)[:, :degree])
    return np.concatenate(found)


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, slack: float = 1.1, turns: int = 30) -> np.ndarray:
    """A part for each node: equal sizes up to `slack`, and few edges between parts.

    Halving along the widest direction gives a start; then nodes move to the
    part that most of their neighbours are in, the largest gains first."""
    part = np.zeros(len(vectors), np.int64)
    for level in range(parts.bit_length() - 1):
        for old in range(1 << level):
            own = np.flatnonzero(part == old)
            centred = vectors[own] - vectors[own].mean(axis=0)
            widest = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            part[own[np.argsort(centred @ widest, kind="stable")[len(own) // 2 :]]] += 1 << level
    room, chance = int(slack * len(vectors) / parts) + 1, np.random.default_rng(0)
    ends = np.repeat(np.arange(len(graph)), graph.shape[1]), graph.ravel()
    a, b = np.concatenate(ends), np.concatenate(ends[::-1])
    for _ in range(turns):
        votes = np.bincount(a * parts + part[b], minlength=len(part) * parts).reshape(-1, parts)
        best = votes.argmax(axis=1)
        gain = votes.max(axis=1) - votes[np.arange(len(part)), part]
        movers = np.flatnonzero((gain > 0) & (chance.random(len(part)) < 0.5))
        movers = movers[np.argsort(-gain[movers], kind="stable")]
        for target in np.unique(best[movers]):
            free = room - np.count_nonzero(part == target)
            part[movers[best[movers] == target][: max(0, free)]] = target
    return part


@dataclass(frozen=True)
class Router:
    """Softmax weights for the part that neighbours are in, and the share of it that a query must visit."""

    weights: np.ndarray
    share: float

    def chances(self, vectors: np.ndarray) -> np.ndarray:
        logits = np.column_stack([vectors, np.ones(len(vectors))]) @ self.weights
        chances = np.exp(logits - logits.max(axis=1, keepdims=True))
        return chances / chances.sum(axis=1, keepdims=True)

    def before(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The parts of each vector, likeliest first, and the chance of all parts before each."""
        chances = self.chances(vectors)
        order = np.argsort(-chances, axis=1, kind="stable")
        ranked = np.take_along_axis(chances, order, axis=1)
        return order, np.cumsum(ranked, axis=1) - ranked


def fit_router(vectors: np.ndarray, settings: SearchSettings) -> Router:
    """Learn parts and routing from a sample, a fifth of which only sets how far queries go."""
    parts = 1 << max(0, min(settings.partitions, len(vectors) // 256).bit_length() - 1)
    if parts < 2:
        return Router(np.zeros((vectors.shape[1] + 1, 1)), 1.0)
    graph = neighbour_graph(vectors, settings.degree)
    near = balanced_parts(vectors, graph, parts)[graph]
    wanted = np.stack([(near == part).mean(axis=1) for part in range(parts)], axis=1)
    held_out = np.arange(len(vectors)) % 5 == 0
    scale = np.sqrt((vectors**2).sum(axis=1).mean())
    inputs = np.column_stack([vectors[~held_out] / scale, np.ones(np.count_nonzero(~held_out))])
    weights, mean, square = (np.zeros((inputs.shape[1], parts)) for _ in range(3))
    for step in range(1, settings.steps + 1):
        logits = inputs @ weights
        chances = np.exp(logits - logits.max(axis=1, keepdims=True))
        chances /= chances.sum(axis=1, keepdims=True)
        slope = inputs.T @ (chances - wanted[~held_out]) / len(inputs)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    weights[:-1] /= scale
    router = Router(weights, 1.0)
    filed = router.chances(vectors).argmax(axis=1)
    order, before = router.before(vectors[held_out])
    place = np.argsort(order, axis=1)
    needed = np.take_along_axis(before, np.take_along_axis(place, filed[graph[held_out]], axis=1), axis=1)
    return Router(weights, float(np.quantile(needed, settings.recall)))


def best_of_block(rows: pa.Table, queries: pa.Table, nearest: int) -> pa.Table:
    """The nearest rows of each query within one block.

    Equal vectors are compared once; of each, the smallest ids are enough."""
    ids, asked = rows["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    vectors, wanted = matrix(rows["embedding"]) + 0.0, matrix(queries["embedding"])
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(ids) and len(asked):
        _, first, name = np.unique(vectors.view(f"V{vectors.itemsize * vectors.shape[1]}").ravel(), return_index=True, return_inverse=True)
        distinct, by_name = vectors[first], np.lexsort((ids, name))
        begins = np.searchsorted(name[by_name], np.arange(len(first) + 1))
        copies = np.minimum(np.diff(begins), nearest + 1)
        take = min(nearest + 1, len(first))
        step = max(1, (1 << 22) // len(first))
        for start in range(0, len(asked), step):
            some = wanted[start : start + step]
            top = np.argpartition(-(some @ distinct.T), take - 1, axis=1)[:, :take].ravel()
            query = np.repeat(np.arange(len(some)), take)
            score = (some[query] * distinct[top]).sum(axis=1)
            pair = np.repeat(np.arange(len(top)), copies[top])
            within = np.arange(len(pair)) - np.repeat(np.cumsum(copies[top]) - copies[top], copies[top])
            found_ids, query, score = ids[by_name[begins[top[pair]] + within]], query[pair], score[pair]
            others = found_ids != asked[start + query]
            found_ids, query, score = found_ids[others], query[others], score[others]
            order = np.lexsort((found_ids, -score, query))
            query = query[order]
            best = np.arange(len(query)) - np.searchsorted(query, query) < nearest
            found.append((asked[start + query[best]], found_ids[order][best], score[order][best]))
    return pa.table([np.concatenate(x) for x in zip(*found, strict=True)], names=["query_id", "vec_id", "score"])


def nearest_vectors(table: DataFrame, is_query: str, settings: SearchSettings | None = None) -> DataFrame:
    """query_id, rank, vec_id and score of the nearest rows of each query row.

    `table` has vec_id and embedding; `is_query` is a condition on vec_id.
    Nearness is the inner product of the original vectors in double precision;
    ties go to the smaller vec_id, and no row finds itself. Zero vectors and
    those that `usable_vectors` leaves out take no part. With too few rows for
    partitions the search is exact. No rows, or no queries: an empty result."""
    settings = settings or SearchSettings()
    rows = usable_vectors(table).where(F.exists("embedding", lambda x: x != 0))
    total = rows.count()
    # Ids are unique here, so about `sample` rows come, wherever they lie.
    chosen = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(max(total, 1))) < settings.sample).limit(2 * settings.sample)
    sample = chosen.select("embedding").toArrow()
    router = fit_router(matrix(sample["embedding"]), settings)

    def filed(batches: Iterator[pa.RecordBatch], visits: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            order, before = router.before(matrix(pa.chunked_array([batch.column(1)])))
            reach = before <= router.share if visits else np.arange(order.shape[1]) < np.ones((len(order), 1))
            row, place = np.nonzero(reach)
            copies = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([pa.array(order[row, place]), *copies.columns], ["cell", *batch.schema.names])

    schema = f"cell bigint, vec_id {rows.schema['vec_id'].dataType.simpleString()}, embedding {rows.schema['embedding'].dataType.simpleString()}"
    index = rows.mapInArrow(lambda batches: filed(batches, False), schema)
    queries = rows.where(is_query).mapInArrow(lambda batches: filed(batches, True), schema)
    found = in_blocks(index, queries, block_rows(rows), lambda a, b: best_of_block(a, b, settings.nearest), "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= settings.nearest)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), "vec_id % 20 = 0")
