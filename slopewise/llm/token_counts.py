"""Token counts of whole texts under a public byte-level BPE vocabulary.

Very long documents are encoded in overlapping chunks. Two neighbouring
encodings are spliced where both have a token boundary that no context can
move: between a character that is not white space and a following single
space. The split pattern of byte-level BPE always starts a new piece there,
and merges never cross pieces. Where an overlap has no such place, it is
widened until it has, or until the text ends."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from slopewise.llm.corpus import per_text, read_documents
from slopewise.llm.textarrays import Texts

#: The split pattern that byte-level BPE vocabularies of this kind are made for.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_STABLE = re.compile(r"(?<=\S) (?=\S)")


class TokenCounter:
    """Counts tokens as the `tokenizers` library does for a byte-level BPE .json file.

    Special tokens written out in a text count as one token each, which is
    that library's default."""

    def __init__(self, path: str, chunk: int = 1 << 16, overlap: int = 1 << 10):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        splitter = described.get("pre_tokenizer") or {}
        plain = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter.get("add_prefix_space")
        special = described.get("added_tokens") or []
        if described["model"]["type"] != "BPE" or not plain or described.get("normalizer") or any(x["lstrip"] or x["rstrip"] or x["single_word"] for x in special):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        names = {x["content"] for x in special}
        letters = _letters_to_bytes()
        ranks = {bytes(letters[c] for c in token): rank for token, rank in described["model"]["vocab"].items() if token not in names}
        self._encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self._lengths[list(ranks.values())] = [len(token) for token in ranks]
        self._special = re.compile("|".join(map(re.escape, sorted(names, key=len, reverse=True)))) if names else None
        self._chunk, self._overlap = chunk, overlap

    def count(self, text: str) -> int:
        if self._special is None or not self._special.search(text):
            return self._ordinary(text)
        parts = self._special.split(text)
        return len(parts) - 1 + sum(map(self._ordinary, parts))

    def _ordinary(self, text: str) -> int:
        if len(text) <= self._chunk + self._overlap:
            return len(self._encoding.encode_ordinary(text))
        return self._spliced(text)

    def _ends(self, part: str) -> np.ndarray:
        """Byte offsets at which the tokens of a part end."""
        return np.cumsum(self._lengths[self._encoding.encode_ordinary(part)])

    def _spliced(self, text: str) -> int:
        total, start = 0, 0
        while start < len(text):
            overlap = self._overlap
            while True:
                border = start + self._chunk
                end = border + overlap
                part = text[start:end]
                ends = self._ends(part)
                if end >= len(text):
                    return total + len(ends)
                after = self._ends(text[border : border + 2 * overlap])
                splice = self._common(text, start, border, end, ends, after)
                if splice is not None:
                    break
                overlap *= 2
            at, tokens = splice
            total, start = total + tokens, at
        return total

    def _common(self, text: str, start: int, border: int, end: int, ends: np.ndarray, after: np.ndarray) -> tuple[int, int] | None:
        """First stable place in the overlap at which tokens end in both encodings."""
        for place in _STABLE.finditer(text, border + 1, end - 1):
            at = place.start()
            left = len(text[start:at].encode())
            right = len(text[border:at].encode())
            i, j = np.searchsorted(ends, left), np.searchsorted(after, right)
            if i < len(ends) and ends[i] == left and j < len(after) and after[j] == right:
                return at, int(i) + 1
        return None


def _letters_to_bytes() -> dict[str, int]:
    """Byte-level BPE files write printable bytes as themselves, others as letters from code point 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def _counter(name: str) -> TokenCounter:
    return TokenCounter(SparkFiles.get(name))


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit for every document; a null text is empty.

    `tokenizer` is the path of a vocabulary file on the driver; Spark ships
    it to the executors."""
    docs.sparkSession.sparkContext.addFile(tokenizer)
    name = os.path.basename(tokenizer)

    def compute(texts: Texts) -> list:
        counter, data = _counter(name), texts.data.tobytes()
        tokens = np.array([counter.count(data[a:b].decode("utf-8", "replace")) for a, b in zip(texts.starts.tolist(), texts.ends.tolist(), strict=True)], dtype=np.int64)
        return [texts.ends - texts.starts, tokens, pa.array(tokens > limit)]

    return per_text(docs, "n_bytes bigint, n_tokens bigint, over_limit boolean", compute)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document under the 50k byte-level vocabulary, and whether they exceed one context."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_documents(spark, tables_dir), os.path.join(folder, "byte_bpe_50k.json"))
