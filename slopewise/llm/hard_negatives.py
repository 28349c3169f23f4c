"""Hard negatives for contrastive training, by exact threshold joins.

For each anchor the best rows of its own label are its positives; the hard
negatives are rows of other labels that score just below them. A block of rows
keeps a row's trailing dimensions out of its index as long as their norm cannot
lift a score to the threshold. Partial scores that the remaining norms cannot
lift that far are dropped early, and thresholds fall until every window is full."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slopewise.llm.components import saved
from slopewise.llm.vector_blocks import block_rows, in_blocks, matrix, usable_vectors

STEP = 8
FALLS = (0.25, 0.3, 0.35, 0.4, 0.5, 1.0)


@dataclass(frozen=True)
class MiningSettings:
    """A negative scores from `floor_percent` to 100 % of its positive.

    Components are rounded down to whole multiples of 1/`scale`, which makes
    scores exact as long as they stay below 2**53."""

    positives: int = 5
    negatives: int = 5
    floor_percent: int = 80
    scale: int = 256


def tail_norms(vectors: np.ndarray) -> np.ndarray:
    """Norm of what is left of each vector from every `STEP`th dimension on."""
    squares = np.add.reduceat(vectors**2, np.arange(0, vectors.shape[1], STEP), axis=1)
    return np.sqrt(np.column_stack([np.cumsum(squares[:, ::-1], axis=1)[:, ::-1], np.zeros(len(vectors))]))


class ThresholdIndex:
    """A block of rows that gives all pairs scoring at least a threshold."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.argsort(-(vectors**2).sum(axis=0), kind="stable")
        self.vectors = vectors[:, self.order]
        self.tails = tail_norms(self.vectors)

    def pairs(self, anchors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchor, row and score of every pair with at least the anchor's `least` score."""
        anchors = anchors[:, self.order]
        tails, least = tail_norms(anchors), least - 0.5  # scores are whole; half a unit covers rounding of norms
        # A row needs a share in its first `indexed` steps: the rest alone cannot reach any threshold.
        indexed = (self.tails * tails.max() >= max(least.min(), 0)).sum(axis=1).clip(1, self.tails.shape[1] - 1)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for steps in np.unique(indexed):
            rows, cut = np.flatnonzero(indexed == steps), steps * STEP
            scores = anchors[:, :cut] @ self.vectors[rows, :cut].T
            a, r = np.nonzero(scores + np.outer(tails[:, steps], self.tails[rows, steps]) >= least[:, None])
            score, r = scores[a, r], rows[r]
            for step in range(steps, self.tails.shape[1] - 1):
                own = slice(step * STEP, (step + 1) * STEP)
                score = score + (anchors[a, own] * self.vectors[r, own]).sum(axis=1)
                alive = score + tails[a, step + 1] * self.tails[r, step + 1] >= least[a]
                a, r, score = a[alive], r[alive], score[alive]
            found.append((a, r, score))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def fill_windows(rows: pa.Table, anchors: pa.Table, owner: np.ndarray, lower: np.ndarray, upper: np.ndarray, wanted: int, same: bool, scale: int) -> pa.Table:
    """For each window, the first `wanted` rows scoring from its `lower` to its `upper` bound.

    Window w belongs to anchor `owner[w]`; `same` asks for rows of the anchor's
    label, else for rows of another. Returns window, vec_id and score."""
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    anchor_ids, anchor_labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    index, wishes = ThresholdIndex(np.floor(scale * matrix(rows["embedding"]))), np.floor(scale * matrix(anchors["embedding"]))
    most = np.ceil(np.sqrt((wishes**2).sum(axis=1)) * index.tails[:, 0].max())[owner] + 1
    lower, upper = np.maximum(lower, -most), np.minimum(upper, most)
    found: list[tuple] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    size = max(1, (1 << 21) // len(ids))
    for start in range(0, len(anchor_ids), size):
        left = np.flatnonzero((owner >= start) & (owner < start + size) & (lower <= upper))
        for fall in FALLS:
            if not len(left):
                break
            reach = np.ceil(upper[left] - fall * (upper[left] - lower[left]))
            own, window_anchor = np.unique(owner[left], return_inverse=True)
            least = np.full(len(own), np.inf)
            np.minimum.at(least, window_anchor, reach)
            a, r, score = index.pairs(wishes[own], least)
            fits = ((labels[r] == anchor_labels[own[a]]) == same) & (ids[r] != anchor_ids[own[a]])
            a, r, score = a[fits], r[fits], score[fits]
            order = np.lexsort((ids[r], -score, a))
            r, score, edges = r[order], score[order], np.searchsorted(a[order], np.arange(len(own) + 1))
            full = np.zeros(len(left), bool)
            for i, window in enumerate(left):
                low, high = edges[window_anchor[i]], edges[window_anchor[i] + 1]
                falling = -score[low:high]
                first, end = np.searchsorted(falling, -upper[window]), np.searchsorted(falling, -reach[i], side="right")
                full[i] = end - first >= wanted or fall == FALLS[-1]
                if full[i]:
                    best = slice(low + first, low + min(end, first + wanted))
                    found.append((np.full(best.stop - best.start, window), ids[r[best]], score[best]))
            left = left[~full]
    return pa.table([np.concatenate(x) for x in zip(*found, strict=True)], names=["window", "vec_id", "score"])


def best_positives(rows: DataFrame, anchors: DataFrame, settings: MiningSettings, size: int) -> DataFrame:
    """anchor_id, positive_id and positive_score of the best rows of each anchor's own label."""

    def compare(block: pa.Table, asked: pa.Table) -> pa.Table:
        ids = asked["vec_id"].to_numpy()
        if not len(ids) or not len(block):
            return pa.table([pa.array([], pa.int64())] * 3, names=["anchor_id", "positive_id", "positive_score"])
        free = np.full(len(ids), np.inf)
        found = fill_windows(block, asked, np.arange(len(ids)), -free, free, settings.positives, True, settings.scale)
        return pa.table([ids[found["window"].to_numpy()], found["vec_id"], found["score"].cast(pa.int64())], names=["anchor_id", "positive_id", "positive_score"])

    by_label = [side.withColumn("cell", F.col("label")) for side in (rows, anchors)]
    found = in_blocks(*by_label, size, compare, "anchor_id bigint, positive_id bigint, positive_score bigint")
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    return found.withColumn("place", place).where(F.col("place") <= settings.positives).drop("place")


def hard_negatives(table: DataFrame, is_anchor: str, settings: MiningSettings | None = None) -> DataFrame:
    """The hardest negatives below each positive of each anchor.

    `table` has vec_id, embedding and a whole-number label; `is_anchor` is a
    condition on vec_id. Returns anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score: for each of an anchor's best rows of its
    own label, the best rows of other labels whose score lies between
    `floor_percent` of the positive's and all of it. Ties go to the smaller
    vec_id. Rows without a label and those that `usable_vectors` leaves out
    take no part. An anchor that is alone with its label has no rows, and a
    positive with a negative score has none either."""
    settings = settings or MiningSettings()
    rows = usable_vectors(table.where("label is not null"), "label")
    anchors, size = rows.where(is_anchor), block_rows(rows)
    positives = saved(best_positives(rows, anchors, settings, size))
    pair = F.struct("positive_id", "positive_score")
    windows = positives.where("positive_score >= 0").groupBy("anchor_id").agg(F.sort_array(F.collect_list(pair)).alias("positives"))
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]

    def compare(block: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(asked) or not len(block):
            return pa.table([pa.array([], pa.int64())] * 5, names=names)
        lists = asked["positives"].combine_chunks()
        owner = np.repeat(np.arange(len(asked)), lists.value_lengths().to_numpy())
        positive_ids, scores = (column.to_numpy() for column in lists.flatten().flatten())
        floor = -(-settings.floor_percent * scores // 100)
        found = fill_windows(block, asked, owner, floor, scores, settings.negatives, False, settings.scale)
        window = found["window"].to_numpy()
        return pa.table([asked["vec_id"].to_numpy()[owner[window]], positive_ids[window], scores[window], found["vec_id"], found["score"].cast(pa.int64())], names=names)

    asked = anchors.join(windows.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    everywhere = [side.withColumn("cell", F.lit(0)) for side in (rows, asked)]
    found = in_blocks(*everywhere, size, compare, ", ".join(f"{name} bigint" for name in names))
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return found.select("anchor_id", "positive_id", rank.alias("rank"), "negative_id", "positive_score", "negative_score").where(F.col("rank") <= settings.negatives)
