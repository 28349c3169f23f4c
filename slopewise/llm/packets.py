"""Moving many small records through Spark's shuffle as few packed rows.

A task sorts its records by destination bucket and emits one binary row per
bucket, holding each field as a plain array. The receiving task gets whole
buckets back as arrays. Millions of records then cost their own bytes and
hardly any time per row."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bucket_count(docs: DataFrame, text_bytes: int = 32 << 20) -> int:
    """So many buckets that each stands for about `text_bytes` of text."""
    total = docs.agg(F.sum(F.octet_length("text")).alias("n")).first().n or 0
    return max(1, -(-total // text_bytes))


def pack(fields: Sequence[np.ndarray], kinds: Sequence[np.dtype | str]) -> bytes:
    """The fields one after another in the types given, each with its length before it."""
    return b"".join(part for f, kind in zip(fields, kinds, strict=True) for part in (len(f).to_bytes(8, "little"), f.astype(kind).tobytes()))


def unpack(data: bytes, kinds: Sequence[np.dtype | str]) -> list[np.ndarray]:
    fields, at = [], 0
    for kind in map(np.dtype, kinds):
        length = int.from_bytes(data[at : at + 8], "little")
        fields.append(np.frombuffer(data, kind, length, at + 8))
        at += 8 + length * kind.itemsize
    return fields


def by_bucket(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket that occurs, with the places of its records in their order."""
    if not len(bucket):
        return
    order = np.argsort(bucket, kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    yield from zip(found.tolist(), np.split(order, starts[1:]), strict=True)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of complete groups from batches that are sorted by `key`."""
    pending: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        keys = table[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if pending and (cut or pending[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_tables([*pending, table.slice(0, cut)])
            pending = []
        elif cut:
            yield table.slice(0, cut)
        pending.append(table.slice(cut))
    if pending:
        yield pa.concat_tables(pending)


def each_group(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """One table per group, from batches that are sorted by `key`."""
    for table in whole_groups(batches, key):
        keys = table[key].to_numpy()
        edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            yield table.slice(start, end - start)


def documents(rows: pa.Table) -> pa.Table:
    """The columns of the documents that `with_buckets` has put into one."""
    column = rows["document"].combine_chunks()
    return pa.table(column.flatten(), names=[field.name for field in column.type])
