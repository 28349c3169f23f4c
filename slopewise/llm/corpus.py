"""Reading the corpus, and running array code over its texts in Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.llm.textarrays import Texts, text_slices


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def id_type(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()


def per_text(docs: DataFrame, columns: str, compute: Callable[[Texts], list]) -> DataFrame:
    """One row per document: its doc_id and the columns that `compute` gives.

    `compute` gets a slice of texts and returns one array per column, with a
    value for each text. Only doc_id and text are read, so other columns of
    `docs`, whatever their names, never clash."""
    names = ["doc_id", *(column.split()[0] for column in columns.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                found = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(texts)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, len(texts)), *found], names)

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type(docs)}, {columns}")


def keep_texts(docs: DataFrame, verdict: Callable[[Texts], np.ndarray]) -> DataFrame:
    """The rows of `docs`, all columns as they are, whose text `verdict` accepts."""
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks = [verdict(texts) for texts in text_slices(batch.column(place))]
            yield batch.filter(pa.array(np.concatenate([np.zeros(0, bool), *masks])))

    return docs.mapInArrow(run, docs.schema)


def with_buckets(docs: DataFrame, buckets: int) -> DataFrame:
    """(document, bucket): whole rows as one column, so that no names clash, dealt out by doc_id."""
    bucket = F.coalesce(F.pmod("doc_id", F.lit(buckets)), F.lit(0)).cast("bigint")
    return docs.select(F.struct("*").alias("document"), bucket.alias("bucket"))
