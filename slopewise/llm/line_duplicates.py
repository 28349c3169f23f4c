"""Removing lines that an earlier document, or an earlier line, already has.

Lines may differ by a few edits. A line within `edits` edits of another must
hold one of that line's `edits + 1` segments unchanged, close to its place. So
each line files its own segments and looks up the substrings of its text that
could be a segment of a line of about its length. Lines that meet are compared
by a bit-parallel edit distance that only follows the band around the
diagonal."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from slopewise.llm.components import saved
from slopewise.llm.corpus import id_type, read_documents, with_buckets
from slopewise.llm.packets import bucket_count, by_bucket, documents, each_group, pack, unpack
from slopewise.llm.textarrays import PrefixHash, Texts, mix, prime_hashes, text_slices

_U64 = np.uint64
FLUSH = 1 << 17
SCHEMA = "bucket bigint, kind int, data binary"
#: Kinds of packets: lines by their hash, segments, line numbers to remove, lines to read again.
LINE, SEGMENT, GONE, CANDIDATE, WANTED, TEXT = range(6)
KINDS = {
    LINE: ("u8", "u4", "i8", "u4"),
    SEGMENT: ("u4", "u1", "u8"),
    GONE: ("i8", "u4", "u4", "u1"),
    CANDIDATE: ("u8", "u8"),
    WANTED: ("i8", "u4", "u4", "u8"),
    TEXT: ("i8", "u4", "u4", "u8", "u4", "u1"),
}


@dataclass(frozen=True)
class LineSettings:
    """Lines under `least_bytes` are never removed. `block` bounds how many
    lines with one segment meet in a task; larger groups meet block by block.
    `bucket_bytes` is about how much text a task holds at once."""

    edits: int = 2
    least_bytes: int = 24
    block: int = 8192
    bucket_bytes: int = 4 << 20


def lines_of(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, text, number) of every line of a slice; numbers count from 0 in each text."""
    newline = np.flatnonzero(texts.data == 0x0A)
    owner = np.concatenate([np.arange(len(texts)), texts.text_of(newline)])
    starts = np.concatenate([texts.starts, newline + 1])
    order = np.lexsort((starts, owner))
    starts, owner = starts[order], owner[order]
    ends = np.append(starts[1:] - 1, 0)
    last = np.append(owner[1:] != owner[:-1], True)
    ends[last] = texts.ends[owner[last]]
    return starts, ends, owner, np.arange(len(starts)) - np.searchsorted(owner, owner)


def line_names(texts: Texts, hashes: PrefixHash, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(name, proof) of each line, from two polynomials, one of them modulo a prime.

    The name mixes both into 64 bits. With the proof, the second polynomial
    alone, the first can be told from it, so together they hold 95 bits: only
    lines equal in both are taken as repeats."""
    proofs = prime_hashes(texts.data, starts, ends)
    return mix(mix(hashes.runs(starts, ends) + (ends - starts).astype(_U64)) + proofs), proofs


def checks(names: np.ndarray) -> np.ndarray:
    """The part of each line's hash that goes with its place, to tell apart the lines of rows that share a doc_id."""
    return names >> _U64(32)


def segment_keys(hashes, starts: np.ndarray, lengths: np.ndarray, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """(line, key) of the segments each line has and of those it could share with a line not longer than itself."""
    lines, keys = [], []
    every, parts = np.arange(len(starts)), edits + 1
    for shorter in range(edits + 1):
        length = lengths - shorter
        for part in range(parts):
            begin, end = length * part // parts, length * (part + 1) // parts
            low = max(-part, shorter - (edits - part))
            high = min(part, shorter + (edits - part))
            for shift in range(low, high + 1):
                at = begin + shift
                fits = (at >= 0) & (at + end - begin <= lengths)
                place = mix((length * parts + part).astype(_U64))
                keys.append(mix(hashes.runs(starts + np.where(fits, at, 0), starts + np.where(fits, at + end - begin, 0)) + place)[fits])
                lines.append(every[fits])
    return np.concatenate(lines), np.concatenate(keys)


def within_edits(lines: list[np.ndarray], a: np.ndarray, b: np.ndarray, edits: int, step: int = 1 << 22) -> np.ndarray:
    """Whether each pair of lines is at most `edits` edits apart.

    One automaton per number of errors runs along the diagonal: bit d of its
    state says that the first `j + d - edits` bytes of line a match the first
    j bytes of line b. Pairs run side by side, sorted by length."""
    sizes = np.array([len(x) for x in lines])
    close = np.abs(sizes[a] - sizes[b]) <= edits
    result = np.zeros(len(a), bool)
    order = np.flatnonzero(close)
    order = order[np.argsort(sizes[b[order]], kind="stable")]
    while len(order):
        longest = sizes[b[order]] + 2 * edits + 1
        take = max(1, int(np.searchsorted(longest * np.arange(1, len(order) + 1), step)))
        use, order = order[:take], order[take:]
        width = int(sizes[b[use]].max(initial=0)) + 3 * edits + 1
        left, right = np.zeros((width + edits, len(use)), np.int16), np.zeros((width, len(use)), np.int16) - 1
        left -= 2
        for column, (i, j) in enumerate(zip(a[use].tolist(), b[use].tolist(), strict=True)):
            left[edits : edits + sizes[i], column] = lines[i]
            right[: sizes[j], column] = lines[j]
        band = (1 << (2 * edits + 1)) - 1
        states = [np.full(len(use), ((1 << (errors + 1)) - 1) << edits, np.int32) & band for errors in range(edits + 1)]
        final = sizes[b[use]]
        target = (1 << (sizes[a[use]] - final + edits)).astype(np.int32)
        for j in range(int(final.max(initial=0)) + 1):
            done = final == j
            if done.any():
                result[use[done]] = (states[edits][done] & target[done]) > 0
            equal = np.zeros(len(use), np.int32)
            for d in range(2 * edits + 1):
                equal |= (left[j + d] == right[j]).astype(np.int32) << d
            before, below = None, None
            fresh = []
            for errors, state in enumerate(states):
                new = state & equal
                if errors:
                    new |= before | (before >> 1) | (below << 1)
                before, below = state, new & band
                fresh.append(below)
            states = fresh
    return result


def near_pairs(lines: list[np.ndarray], group: np.ndarray, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places in the same group (sorted) whose lines are within `edits` edits."""
    sizes = np.array([len(x) for x in lines])
    owner = np.repeat(np.arange(len(lines)), sizes)
    letters = np.bincount(owner * 32 + (np.concatenate(lines) & 31), minlength=32 * len(lines)).reshape(-1, 32).astype(np.int32)
    found, step = [], 1
    at = np.arange(len(lines))
    while True:
        at = at[at + step < len(lines)]
        at = at[group[at] == group[at + step]]
        if not len(at):
            break
        near = at[np.abs(sizes[at] - sizes[at + step]) <= edits]
        near = near[np.abs(letters[near] - letters[near + step]).sum(axis=1) <= 2 * edits]
        found.append(np.stack([near, near + step], axis=1))
        step += 1
    pairs = np.concatenate([*found, np.zeros((0, 2), np.int64)])
    good = within_edits(lines, pairs[:, 0], pairs[:, 1], edits)
    return pairs[good, 0], pairs[good, 1]


def _packets(rows: list[tuple[int, int, bytes]]) -> Iterator[pa.RecordBatch]:
    for low in range(0, len(rows), 64):
        a, b, c = zip(*rows[low : low + 64], strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int32()), pa.array(c, pa.binary())], ["bucket", "kind", "data"])


def _sent(kind: int, bucket: np.ndarray, *fields: np.ndarray) -> list[tuple[int, int, bytes]]:
    return [(int(b), kind, pack([f[i] for f in fields], KINDS[kind])) for b, i in by_bucket(bucket.astype(np.int64))]


def _read(table: pa.Table, kind: int) -> list[np.ndarray]:
    parts = [unpack(d, KINDS[kind]) for k, d in zip(table["kind"].to_pylist(), table["data"].to_pylist(), strict=True) if k == kind]
    return [np.concatenate(x) for x in zip(*parts, strict=True)] if parts else [np.zeros(0, k) for k in KINDS[kind]]


def _earlier(order: np.ndarray, same: np.ndarray) -> np.ndarray:
    """Marks in `order` that follow an equal neighbour."""
    again = np.zeros(len(order), bool)
    again[1:] = same[order][1:] == same[order][:-1]
    return again


def _places(doc: np.ndarray, number: np.ndarray, check: np.ndarray) -> np.ndarray:
    """One value for each line of each document."""
    return mix(mix(doc.astype(_U64)) + (number.astype(_U64) << _U64(32) | check.astype(_U64)))


def _settled(name: np.ndarray, proof: np.ndarray, doc: np.ndarray, number: np.ndarray, buckets: int) -> list[tuple[int, int, bytes]]:
    """Packets with the first place of each line, and with all later places, which go.

    Rows that share a doc_id can hold a line in the same place. That is one
    place, not a repeat."""
    order = np.lexsort((number, doc, proof, name))
    new = ~(_earlier(order, name) & _earlier(order, proof))
    first = order[new]
    lead = first[np.cumsum(new) - 1]
    gone = order[(doc[order] != doc[lead]) | (number[order] != number[lead])]
    rows = _sent(GONE, doc[gone] % buckets, doc[gone], number[gone], checks(name[gone]), np.zeros(len(gone)))
    return rows + _sent(LINE, name[first] % _U64(buckets), name[first], proof[first], doc[first], number[first])


def _file_lines(docs: DataFrame, settings: LineSettings, buckets: int) -> DataFrame:
    """Lines and segments of all texts; a line seen before in the same task is settled on the spot."""
    modulus = _U64(buckets)

    def flush(parts: list[list[np.ndarray]], keyed: list[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        rows = _settled(*(np.concatenate(x) for x in zip(*parts, strict=True)), buckets)
        key, line = (np.concatenate(x) for x in zip(*keyed, strict=True))
        order = np.lexsort((line, key))
        order = order[~_earlier(order, mix(key) + line)]
        key, line = key[order], line[order]
        short = key >> _U64(24)
        yield from _packets(rows + _sent(SEGMENT, key % modulus, short & _U64(0xFFFFFFFF), short >> _U64(32), line))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, keyed, held = [], [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for texts in text_slices(batch.column(1)):
                starts, ends, owner, number = lines_of(texts)
                use = ends - starts >= settings.least_bytes
                starts, ends, owner, number = (x[use] for x in (starts, ends, owner, number))
                if not len(starts):
                    continue
                hashes = texts.hashes()
                name, proof = line_names(texts, hashes, starts, ends)
                parts.append([name, proof, ids[texts.first + owner].astype(np.int64), number])
                _, first = np.unique(name, return_index=True)
                line, key = segment_keys(hashes, starts[first], (ends - starts)[first], settings.edits)
                keyed.append([key, name[first][line]])
                held += len(starts)
                if held >= FLUSH:
                    yield from flush(parts, keyed)
                    parts, keyed, held = [], [], 0
        if held:
            yield from flush(parts, keyed)

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(run, SCHEMA)


def _meet(filed: DataFrame, settings: LineSettings, buckets: int) -> DataFrame:
    """First places of all lines, repeats to remove, and lines that share a segment with another line."""
    modulus = _U64(buckets)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in each_group(batches, "bucket"):
            rows = [(b, GONE, d) for b, k, d in zip(*(table[c].to_pylist() for c in ("bucket", "kind", "data")), strict=True) if k == GONE]
            rows += _settled(*_read(table, LINE), buckets)
            low, high, line = _read(table, SEGMENT)
            key = low.astype(_U64) | high.astype(_U64) << _U64(32)
            order = np.lexsort((line, key))
            key, line = key[order], line[order]
            new = np.ones(len(key), bool)
            new[1:] = (key[1:] != key[:-1]) | (line[1:] != line[:-1])
            key, line = key[new], line[new]
            _, group, sizes = np.unique(key, return_inverse=True, return_counts=True)
            use = sizes[group] > 1 if len(key) else np.zeros(0, bool)
            key, line, size = key[use], line[use], sizes[group][use] if len(key) else sizes
            blocks = -(-size // settings.block)
            own = (mix(line) % np.maximum(blocks, 1).astype(_U64)).astype(np.int64)
            other = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
            own, key, line = np.repeat(own, blocks), np.repeat(key, blocks), np.repeat(line, blocks)
            cell = mix(mix(key) + (np.minimum(own, other) << 32 | np.maximum(own, other)).astype(_U64))
            rows += _sent(CANDIDATE, line % modulus, line, cell)
            yield from _packets(rows)

    return filed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, SCHEMA)


def _wanted(met: DataFrame, buckets: int) -> DataFrame:
    """Where to read each line that has to be compared, by bucket of its document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in each_group(batches, "bucket"):
            name, _, doc, number = _read(table, LINE)
            line, cell = _read(table, CANDIDATE)
            order = np.argsort(name)
            at = order[np.searchsorted(name[order], line)] if len(line) else np.zeros(0, np.int64)
            yield from _packets(_sent(WANTED, doc[at] % buckets, doc[at], number[at], checks(name[at]), cell))

    return met.where(f"kind in ({LINE}, {CANDIDATE})").repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, SCHEMA)


def _fetch(docs: DataFrame, wanted: DataFrame, buckets: int) -> DataFrame:
    """The text of every wanted line, by bucket of the group in which it is compared."""

    def read(found: pa.Table, asked: pa.Table) -> pa.Table:
        texts = documents(found)
        doc, number, check, cell = _read(asked, WANTED)
        order = np.lexsort((number, doc))
        doc, number, check, cell = doc[order], number[order], check[order], cell[order]
        rows: list[tuple[int, int, bytes]] = []
        ids = texts["doc_id"].to_numpy() if len(doc) else np.zeros(0, np.int64)
        for part in text_slices(texts["text"]) if len(doc) else ():
            starts, ends, owner, numbers = lines_of(part)
            places = np.searchsorted(owner, np.arange(len(part) + 1))
            low, high = np.searchsorted(doc, ids[part.rows], "left"), np.searchsorted(doc, ids[part.rows], "right")
            ask = np.repeat(low - np.cumsum(high - low) + (high - low), high - low) + np.arange((high - low).sum())
            text = np.repeat(np.arange(len(part)), high - low)
            line = places[text] + number[ask]
            good = line < places[text + 1]
            ask, line = ask[good], line[good]
            good = checks(line_names(part, part.hashes(), starts[line], ends[line])[0]) == check[ask]
            ask, line = ask[good], line[good]
            size = ends[line] - starts[line]
            for bucket, i in by_bucket((cell[ask] % _U64(buckets)).astype(np.int64)):
                data = np.concatenate([part.data[s:e] for s, e in zip(starts[line[i]], ends[line[i]], strict=True)])
                rows.append((bucket, TEXT, pack([doc[ask[i]], number[ask[i]], check[ask[i]], cell[ask[i]], size[i], data], KINDS[TEXT])))
        return pa.Table.from_batches(_packets(rows), pa.schema([("bucket", pa.int64()), ("kind", pa.int32()), ("data", pa.binary())]))

    return docs.groupBy("bucket").cogroup(wanted.groupBy("bucket")).applyInArrow(read, SCHEMA)


def _compare(fetched: DataFrame, settings: LineSettings, buckets: int) -> DataFrame:
    """Lines within a few edits of an earlier line."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in each_group(batches, "bucket"):
            doc, number, check, cell, size, data = _read(table, TEXT)
            lines = np.split(data, np.cumsum(size.astype(np.int64))[:-1])
            order = np.lexsort((check, number, doc, cell))
            order = order[~_earlier(order, _places(doc, number, check) + cell)]
            _, later = near_pairs([lines[i] for i in order], cell[order], settings.edits)
            gone = np.unique(order[later])
            yield from _packets(_sent(GONE, doc[gone] % buckets, doc[gone], number[gone], check[gone], np.ones(len(gone))))

    return fetched.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, SCHEMA)


def _removals(parts: DataFrame, docs: DataFrame, settings: LineSettings, buckets: int) -> DataFrame:
    """All line numbers to remove, by bucket of their document."""
    met = saved(_meet(_file_lines(docs, settings, buckets), settings, buckets))
    similar = _compare(_fetch(parts, _wanted(met, buckets), buckets), settings, buckets)
    return met.where(f"kind = {GONE}").unionAll(similar).select("bucket", "kind", "data")


def _numbers(removed: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(doc_id, line number, check, kind) of the lines to remove, each once; a repeat counts before a similar line."""
    doc, number, check, kind = _read(removed, GONE)
    order = np.lexsort((kind, check, number, doc))
    order = order[~_earlier(order, _places(doc, number, check))]
    return doc[order], number[order], check[order], kind[order]


def _own_lines(text: str, number: np.ndarray, check: np.ndarray) -> np.ndarray:
    """Which of the places given hold the line that is meant, in a text that shares its doc_id."""
    (texts,) = text_slices(pa.array([text]))
    starts, ends, _, _ = lines_of(texts)
    inside = number < len(starts)
    at = np.where(inside, number, 0)
    return inside & (checks(line_names(texts, texts.hashes(), starts, ends)[0])[at] == check)


def count_duplicate_lines(docs: DataFrame, settings: LineSettings | None = None) -> DataFrame:
    """doc_id, n_lines, n_repeated and n_similar: what `remove_duplicate_lines` finds in each document.

    A null text has no lines."""
    settings = settings or LineSettings()
    buckets = bucket_count(docs, settings.bucket_bytes)
    parts = with_buckets(docs.select("doc_id", "text"), buckets)

    def count(found: pa.Table, removed: pa.Table) -> pa.Table:
        counted, (doc, _, _, kind) = documents(found), _numbers(removed)
        ids = counted["doc_id"].fill_null(0).to_numpy()
        named = counted["doc_id"].is_valid().to_numpy()
        columns = [counted["n_lines"].to_numpy()]
        for wanted in range(2):
            own = doc[kind == wanted]
            columns.append(np.where(named, np.searchsorted(own, ids, "right") - np.searchsorted(own, ids, "left"), 0))
        return pa.table([counted["doc_id"], *(pa.array(c, pa.int64()) for c in columns)], names=["doc_id", "n_lines", "n_repeated", "n_similar"])

    gone = _removals(parts, docs, settings, buckets)
    schema = f"doc_id {id_type(docs)}, n_lines bigint, n_repeated bigint, n_similar bigint"
    breaks = F.char_length("text") - F.char_length(F.replace("text", F.lit("\n"), F.lit("")))
    lines = with_buckets(docs.select("doc_id", F.coalesce(breaks + 1, F.lit(0)).cast("bigint").alias("n_lines")), buckets)
    return lines.groupBy("bucket").cogroup(gone.groupBy("bucket")).applyInArrow(count, schema)


def remove_duplicate_lines(docs: DataFrame, settings: LineSettings | None = None) -> DataFrame:
    """`docs` without the lines that come earlier in the corpus, exactly or within a few edits.

    Earlier means a smaller doc_id, or the same and a smaller line number;
    lines are judged on the input. All other columns stay as they are. A
    document that loses all its lines keeps an empty text, and a null text
    stays null. Documents without a doc_id stay whole; rows that share one
    count as one document, and a line in the same place of several such rows
    stays in each."""
    settings = settings or LineSettings()
    buckets = bucket_count(docs, settings.bucket_bytes)
    parts = with_buckets(docs, buckets)

    def cut(found: pa.Table, removed: pa.Table) -> pa.Table:
        texts, (doc, number, check, _) = documents(found), _numbers(removed)
        left, ids = texts["text"].to_pylist(), texts["doc_id"].to_pylist()
        rows = Counter(ids)
        for i, name in enumerate(ids):
            low, high = np.searchsorted(doc, [name, name + 1]) if name is not None else (0, 0)
            if high > low and left[i] is not None:
                own = slice(None) if rows[name] == 1 else _own_lines(left[i], number[low:high], check[low:high])
                drop = set(number[low:high][own].tolist())
                left[i] = "\n".join(line for at, line in enumerate(left[i].split("\n")) if at not in drop)
        place = texts.column_names.index("text")
        texts = texts.set_column(place, "text", pa.array(left, texts.schema.field(place).type))
        columns = [texts.column(i).combine_chunks() for i in range(texts.num_columns)]
        return pa.table({"document": pa.StructArray.from_arrays(columns, fields=list(texts.schema))})

    gone = _removals(parts, docs, settings, buckets)
    schema = StructType([StructField("document", docs.schema)])
    return parts.groupBy("bucket").cogroup(gone.groupBy("bucket")).applyInArrow(cut, schema).select("document.*")


def duplicate_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines of every document an earlier line repeats, exactly or nearly."""
    return count_duplicate_lines(read_documents(spark, tables_dir))
