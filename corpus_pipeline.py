"""A training corpus from raw documents, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps,
with their columns; the last returns the mix to train on. `run` writes every
stage's result as Parquet before the next one reads it, so a lost executor
never costs more than one stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.llm.components import saved
from slopewise.llm.corpus import read_documents
from slopewise.llm.decontamination import benchmark_leaks
from slopewise.llm.language import fit_language_model, keep_known_languages, ngram_counts
from slopewise.llm.line_duplicates import remove_duplicate_lines
from slopewise.llm.mixing import mixed_corpus
from slopewise.llm.near_duplicates import near_duplicates


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a recognisable language, by a model of the labelled ones."""
    return keep_known_languages(docs, fit_language_model(ngram_counts(docs.where("lang is not null"))))


def new_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that an earlier document has, and documents of which nothing is left."""
    cleaned = remove_duplicate_lines(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return docs.join(near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark, of five words or more: clean documents hold shorter ones, too."""
    leaks = benchmark_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), least_words=5)
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def source_mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mix the sources to their target weights, repeating documents where needed."""
    return mixed_corpus(docs)


STAGES = [
    ("known language", known_language),
    ("new lines", new_lines),
    ("one of each group", one_of_each_group),
    ("without benchmark", without_benchmark),
    ("source mixture", source_mixture),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix from the documents in `tables_dir`."""
    docs = read_documents(spark, tables_dir)
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
