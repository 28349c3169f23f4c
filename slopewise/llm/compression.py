"""Quality rules: word statistics and compression bands.

Repetitive text compresses far better than prose, and encoded or random text
far worse. How well prose compresses depends on its length, so a document's
zstandard ratio (compressed over plain bytes) is held against limits for its
length. Whole documents show repetition at any distance; fixed chunks show a
bad stretch that the rest of a long document would hide."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession

from slopewise.llm.corpus import per_text, read_documents
from slopewise.llm.textarrays import Texts, mix, shingle_hashes

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


@dataclass(frozen=True)
class CompressionBands:
    """Ratios allowed from each length on: (least bytes, lowest, highest).

    Texts shorter than the first length pass: a frame header and a few words
    say nothing. Longer texts than `chunk_bytes` are also judged in chunks of
    that length, the last of which ends with the text, so every byte counts. A
    document fails if more than `bad_chunks` of its chunks do."""

    bands: tuple[tuple[int, float, float], ...] = (
        (256, 0.30, 0.88),
        (1024, 0.25, 0.75),
        (4096, 0.22, 0.65),
        (16384, 0.20, 0.60),
    )
    chunk_bytes: int = 4096
    bad_chunks: float = 0.1
    level: int = 3

    def fits(self, lengths: np.ndarray, ratios: np.ndarray) -> np.ndarray:
        band = np.searchsorted([b[0] for b in self.bands], lengths, side="right")
        low = np.array([0.0, *(b[1] for b in self.bands)])
        high = np.array([np.inf, *(b[2] for b in self.bands)])
        return (ratios >= low[band]) & (ratios <= high[band])


def word_statistics(texts: Texts) -> dict[str, np.ndarray]:
    """Words, their characters, symbols, repeated lines and repeated word triples per text."""
    starts, ends = texts.words()
    owner = texts.text_of(starts)
    hashes = texts.hashes()
    n_texts = len(texts)

    def marked(mask: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
        return total[texts.ends] - total[texts.starts]

    in_word = np.zeros(len(texts.data) + 1, np.int8)
    in_word[starts] += 1
    in_word[ends] -= 1
    depth = np.cumsum(in_word[:-1], dtype=np.int8)
    characters = (texts.data & 0xC0) != 0x80

    newline = np.flatnonzero(texts.data == 0x0A)
    line_starts = np.sort(np.concatenate([texts.starts, newline + 1]))
    line_ends = np.sort(np.concatenate([texts.ends, newline]))
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    line_owner = texts.text_of(line_starts)
    lines = mix(hashes.runs(line_starts, line_ends) + mix(line_owner))
    _, first = np.unique(lines, return_index=True)
    duplicates = np.bincount(line_owner, minlength=n_texts) - np.bincount(line_owner[first], minlength=n_texts)

    triples, at = shingle_hashes(mix(hashes.runs(starts, ends)), owner, 3)
    order = np.argsort(mix(triples + mix(owner[at])), kind="stable")
    keys = mix(triples + mix(owner[at]))[order]
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[1:] == keys[:-1]
    repeated = at[order[same[1:] | same[:-1]]]
    words = np.zeros(len(starts), bool)
    for step in range(3):
        words[repeated + step] = True

    return {
        "n_words": np.bincount(owner, minlength=n_texts),
        "word_chars": marked(characters & (depth > 0)),
        "n_symbols": marked(SYMBOLS[texts.data]),
        "n_dup_lines": duplicates,
        "n_repeat_words": np.bincount(owner[words], minlength=n_texts),
    }


def compression_verdicts(texts: Texts, bands: CompressionBands) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: its ratio, the share of chunks outside their band, and whether it passes."""
    compressor = zstandard.ZstdCompressor(level=bands.level, write_content_size=False)
    data = memoryview(np.ascontiguousarray(texts.data))
    sizes = texts.ends - texts.starts
    ratios, shares = np.ones(len(texts)), np.zeros(len(texts))
    step = bands.chunk_bytes
    for i, (start, end) in enumerate(zip(texts.starts.tolist(), texts.ends.tolist(), strict=True)):
        if end == start:
            continue
        ratios[i] = len(compressor.compress(data[start:end])) / (end - start)
        if end - start > step:
            places = [*range(start, end - step, step), end - step]
            chunks = np.array([len(compressor.compress(data[at : at + step])) / step for at in places])
            shares[i] = 1 - bands.fits(np.full(len(chunks), step), chunks).mean()
    return ratios, shares, bands.fits(sizes, ratios) & (shares <= bands.bad_chunks)


def compression_quality(docs: DataFrame, bands: CompressionBands | None = None, least_words: int = 50) -> DataFrame:
    """Word statistics and quality verdicts, one row per document.

    `base_failed`: fewer than `least_words` words, or over half of the words
    lie in repeated word triples. `kept`: not failed, and inside the
    compression bands. A null text counts as empty: no words, so it fails.
    Every row is judged by its own text, so repeated rows give repeated results."""
    bands = bands or CompressionBands()

    def compute(texts: Texts) -> list:
        found = word_statistics(texts)
        ratio, share, fits = compression_verdicts(texts, bands)
        failed = (found["n_words"] < least_words) | (100 * found["n_repeat_words"] > 50 * found["n_words"])
        return [*(x.astype(np.int64) for x in found.values()), failed, fits & ~failed, ratio, share]

    return per_text(
        docs,
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
        "base_failed boolean, kept boolean, zstd_ratio double, bad_chunk_share double",
        compute,
    )


def compression_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the quality rules keep, with the figures behind each verdict."""
    return compression_quality(read_documents(spark, tables_dir))
