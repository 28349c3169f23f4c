"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. For each bit, a binary classifier
over hashed byte n-grams tells the languages with a 1 from those with a 0. A
text's margins are compared with every codeword by a weighted loss, so a few
wrong bits still decode to the right language; a text about as near to a
second codeword is flagged as ambiguous."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.llm.corpus import keep_texts, per_text, read_documents
from slopewise.llm.textarrays import Texts, text_slices

BUCKET_BITS = 14
UNDETERMINED = "und"
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that models never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def ngram_buckets(data: np.ndarray) -> np.ndarray:
    """Buckets of the byte triples that start at each position but the last two."""
    code = _LOWER[data]
    triple = (code[:-2] << np.uint32(16)) | (code[1:-1] << np.uint32(8)) | code[2:]
    return (triple * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)


def codewords(languages: int, longest: int = 31, seed: int = 5) -> np.ndarray:
    """A row of +1 and -1 per language, rows far apart.

    Up to six languages get every distinct split of them; more get balanced
    random splits, the best of several draws."""
    if languages < 2:
        return np.zeros((languages, 0))
    if languages <= 6:
        splits = np.arange(1, 2 ** (languages - 1))
        return np.array([[1 if split >> row & 1 else -1 for split in splits] for row in range(languages)], dtype=float)
    random, best, apart = np.random.default_rng(seed), None, -1
    for _ in range(64):
        half = np.where(np.arange(languages) < languages // 2, 1.0, -1.0)
        code = np.stack([random.permutation(half) for _ in range(longest)], axis=1)
        nearest = ((longest - code @ code.T) / 2 + longest * np.eye(languages)).min()
        if nearest > apart:
            best, apart = code, nearest
    return best


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    trust: np.ndarray

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best language of each row of mean log odds, and how sure that is (0 to 1)."""
        z = np.clip((margins - self.centre) / self.scale, -4, 4)
        loss = np.log1p(np.exp(-2 * z[:, None, :] * self.code[None])) @ self.trust
        odds = np.exp(-4 * (loss - loss.min(axis=1, keepdims=True)))
        return loss.argmin(axis=1), 1 / odds.sum(axis=1)


def fit_language_model(counts: dict[str, np.ndarray]) -> LanguageModel:
    """Binary classifiers for all codeword bits, from n-gram counts per language.

    Each weight is the log odds of an n-gram between the two sides of a bit,
    all languages counting alike. Margins are centred between the two nearest
    languages of either side; bits that separate them poorly count less."""
    languages = sorted(counts)
    code = codewords(len(languages))
    if not languages:
        nothing = np.zeros(0)
        return LanguageModel([], code, np.zeros((1 << BUCKET_BITS, 0), np.float32), nothing, nothing, nothing)
    rates = np.array([(counts[x] + 0.5) / (counts[x] + 0.5).sum() for x in languages])
    weights = np.zeros((1 << BUCKET_BITS, code.shape[1]))
    for bit in range(code.shape[1]):
        weights[:, bit] = np.log(rates[code[:, bit] > 0].mean(axis=0) / rates[code[:, bit] < 0].mean(axis=0))
    means = rates @ weights
    low = np.where(code > 0, means, np.inf).min(axis=0, initial=np.inf)
    high = np.where(code < 0, means, -np.inf).max(axis=0, initial=-np.inf)
    gap = np.maximum((low - high) / 2, 1e-3)
    return LanguageModel(languages, code, weights.astype(np.float32), (low + high) / 2, gap, gap / max(gap.sum(), 1e-9))


def ngram_counts(docs: DataFrame) -> dict[str, np.ndarray]:
    """N-gram counts of all labelled documents, summed by language in Spark.

    The driver receives one table of fixed size per language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = np.array(batch.column(0).to_pylist(), dtype=object)
            for texts in text_slices(batch.column(1)):
                if len(texts.data) < 3:
                    continue
                buckets = ngram_buckets(texts.data)
                labels, which = np.unique(languages[texts.rows], return_inverse=True)
                text = np.repeat(np.arange(len(texts)), texts.ends - texts.starts)
                inside = text[:-2] == text[2:]
                buckets, owner = buckets[inside], which[text[:-2][inside]]
                for i, label in enumerate(labels):
                    found = np.bincount(buckets[owner == i], minlength=1 << BUCKET_BITS)
                    totals[label] = totals.get(label, 0) + found
        for label, found in totals.items():
            used = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([label] * len(used), pa.string()), pa.array(used), pa.array(found[used])], ["lang", "bucket", "n"])

    rows = docs.select("lang", "text").mapInArrow(count, "lang string, bucket bigint, n bigint")
    counts: dict[str, np.ndarray] = {}
    for lang, cells in rows.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).groupBy("lang").agg(F.collect_list(F.struct("bucket", "n"))).toLocalIterator():
        counts[lang] = np.zeros(1 << BUCKET_BITS)
        counts[lang][[cell.bucket for cell in cells]] = [cell.n for cell in cells]
    return counts


def has_letter(texts: Texts) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(_LETTER[texts.data], dtype=np.int64)])
    found = total[texts.ends] > total[texts.starts]
    for i in np.flatnonzero(~found & (texts.ends > texts.starts)):
        found[i] = any(map(str.isalpha, texts.data[texts.starts[i] : texts.ends[i]].tobytes().decode("utf-8", "replace")))
    return found


def predict(model: LanguageModel, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of each text of a slice."""
    margins = np.zeros((len(texts), model.code.shape[1]))
    sizes = np.maximum(texts.ends - texts.starts - 2, 0)
    if sizes.any():
        buckets = ngram_buckets(texts.data)
        filled = np.flatnonzero(sizes)
        edges = np.stack([texts.starts[filled], texts.starts[filled] + sizes[filled]], axis=1).ravel()
        for bit in range(margins.shape[1]):
            values = np.append(model.weights[:, bit][buckets], np.float32(0)).astype(np.float64)
            margins[filled, bit] = np.add.reduceat(values, edges)[::2] / sizes[filled]
    names = np.array([*model.languages, UNDETERMINED], dtype=object)
    if not model.languages:
        return np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts))
    known = has_letter(texts)
    best, score = model.decode(margins)
    return names[np.where(known, best, len(names) - 1)], np.where(known, score, 0.0)


def predict_language(docs: DataFrame, model: LanguageModel, least_score: float = 0.6) -> DataFrame:
    """doc_id, lang_pred, score and ambiguous for every document, from its text alone.

    `und` with score 0 stands for a text that is null, has no letter, or
    meets a model that has learned nothing."""

    def compute(texts: Texts) -> list:
        language, score = predict(model, texts)
        return [pa.array(language, pa.string()), score, (language != UNDETERMINED) & (score < least_score)]

    return per_text(docs, "lang_pred string, score double, ambiguous boolean", compute)


def keep_known_languages(docs: DataFrame, model: LanguageModel, least_score: float = 0.6) -> DataFrame:
    """Documents whose language is certain enough; a model without languages rejects nothing."""

    def verdict(texts: Texts) -> np.ndarray:
        language, score = predict(model, texts)
        return (language != UNDETERMINED) & (score >= least_score) | (not model.languages)

    return keep_texts(docs, verdict)


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document by a model that learned from four fifths of them."""
    docs = read_documents(spark, tables_dir)
    out = held_out(F.col("doc_id"), 5, 0)
    model = fit_language_model(ngram_counts(docs.where(~out & F.col("lang").isNotNull())))
    return predict_language(docs, model).select("doc_id", out.alias("held_out"), "lang_pred", "score", "ambiguous")
