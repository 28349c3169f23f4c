"""Mixing sources to target weights by capped water-filling.

Every source should give a share of the mix in proportion to its weight, but
no document may be repeated more than `max_epochs` times. Sources that would
exceed that are clamped and their excess goes to the others by weight, until
none exceeds it. Each source then gives whole repetitions of all its
documents and one seeded fractional repetition: documents in a random order
until the target is met, the last of them cut."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slopewise.llm.components import saved
from slopewise.llm.corpus import read_documents

WORD = "[^\\x20\\x09-\\x0D]+"
ORDER_BLOCKS = 4096


def word_count(text: Column) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), max_epochs: int = 3) -> DataFrame:
    """Words that each source should give; `sizes` has (source, source_size), one row per source.

    Sources take the weights in turn, ordered by code point with null last.
    The clamped set only grows, so the level (words per unit of weight) is
    all that a round needs from the last; each round is one small aggregate."""
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sizes.withColumn("place", place).select("source", "source_size", weight.alias("weight"))
    cap = F.col("source_size") * max_epochs
    level, clamped = 0.0, -1
    while True:
        full = cap <= F.col("weight") * level
        row = sources.agg(
            F.sum("source_size").alias("words"),
            F.coalesce(F.sum(F.when(full, cap)), F.lit(0)).alias("fixed"),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)).alias("open"),
            F.count(F.when(full, 1)).alias("clamped"),
        ).first()
        if row.clamped == clamped or not row.open:
            break
        level, clamped = (row.words - row.fixed) / row.open, row.clamped
    return sources.select("source", "source_size", F.least(cap.cast("double"), F.col("weight") * level).alias("target"))


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), max_epochs: int = 3, seed: int = 17
) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Returns doc_id, source, size, source_size, target and taken. Documents
    without words take part with size 0. Order within a source depends on
    doc_id and seed alone, so reruns agree. A source's order is summed in
    blocks of hash values first, so no task ever sees a whole source. Texts are
    read once: their sizes are kept in the checkpoint folder."""
    order = F.xxhash64(F.col("doc_id"), F.lit(seed))
    block = F.pmod(F.shiftrightunsigned(order, 40), F.lit(ORDER_BLOCKS))
    sized = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), order.alias("place"), block.alias("block")))
    blocks = sized.groupBy("source", "block").agg(F.sum("size").alias("block_size"))
    before = F.sum("block_size").over(Window.partitionBy("source").orderBy("block")) - F.col("block_size")
    targets = source_targets(blocks.groupBy("source").agg(F.sum("block_size").alias("source_size")), weights, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = (
        blocks.withColumn("before", before)
        .alias("b")
        .join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")))
        .select("b.source", "block", "before", "source_size", "target", whole.alias("whole"))
        .withColumn("rest", F.round("target").cast("bigint") - F.col("whole") * F.col("source_size"))
    )
    inside = F.sum("size").over(Window.partitionBy("d.source", "d.block").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1))
    extra = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - F.col("before") - F.coalesce(inside, F.lit(0))))
    return (
        sized.alias("d")
        .join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.block") == F.col("p.block")))
        .select("doc_id", "d.source", "size", "source_size", "target", (F.col("whole") * F.col("size") + extra).cast("bigint").alias("taken"))
    )


def mixed_corpus(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), max_epochs: int = 3, seed: int = 17) -> DataFrame:
    """The mix itself: the columns of `docs` and `repetition`, a row for every time a document is taken.

    A document that is taken in part keeps its first words, joined by single
    spaces. Documents that the mix does not need are left out. Rows that repeat a
    doc_id are each taken as often as the one that is taken most."""
    plan = mix_sources(docs, weights, max_epochs, seed).groupBy("doc_id").agg(F.max("size").alias("size"), F.max("taken").alias("taken"))
    plan = plan.where("taken > 0").select(F.col("doc_id").alias("id"), F.struct("size", "taken").alias("plan"))
    times = F.explode(F.sequence(F.lit(1), F.ceil(F.col("plan.taken") / F.col("plan.size")).cast("int")))
    rows = docs.select("doc_id", F.struct("*").alias("document")).join(plan, F.col("doc_id") == F.col("id")).select("document", "plan", times.alias("repetition"))
    words = F.least(F.col("plan.size"), F.col("plan.taken") - (F.col("repetition") - 1) * F.col("plan.size")).cast("int")
    first = F.array_join(F.slice(F.regexp_extract_all("document.text", F.lit(WORD), 0), 1, words), " ")
    text = F.when(words == F.col("plan.size"), F.col("document.text")).otherwise(first)
    return rows.withColumn("document", F.col("document").withField("text", text)).select("document.*", "repetition")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources at weights 5, 2, 1 takes from each document."""
    return mix_sources(read_documents(spark, tables_dir)).drop("source")
