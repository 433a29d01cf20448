"""Mixing sources to target weights by systematic sampling, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinedex.llm.batches import read_table
from cinedex.plans.joins import broadcast_if_small
from cinedex.plans.ranking import with_position

WEIGHTS = (5.0, 2.0, 1.0)
# The per-source table is broadcast up to this many sources and shuffled beyond.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Number of words; 0 for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """The size each source contributes: ``total`` times all sizes, shared by weight.

    ``sizes`` has one row per source: source, source_size, docs. Sources take
    the weights in turn, by code point with the missing source last. A target
    stops at ``most`` times its source's size and the excess is shared among
    the others by weight; so target = min(most * size, level * weight) for one
    level. Taken in order of size per weight, the level is the largest share
    per weight that is left over after stopping all sources before.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    ranked = sizes.select(
        "*", F.element_at(F.array(*map(F.lit, weights)), turn).alias("weight"),
        (F.sum("docs").over(by_name) - F.col("docs")).alias("docs_before"),
        (F.lit(most) * F.col("source_size")).alias("stop"),
        (F.lit(total) * F.sum("source_size").over(everything)).alias("wanted"))
    by_room = Window.orderBy(F.col("stop") / F.col("weight"), F.col("source").asc_nulls_last())
    stopped = F.sum("stop").over(by_room) - F.col("stop")
    open_weight = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    level = ranked.withColumn("level", (F.col("wanted") - stopped) / open_weight)
    return level.select(
        "source", "source_size", "docs_before",
        F.least("stop", F.max("level").over(everything) * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, size: Column, weights: tuple[float, ...] = WEIGHTS,
                total: float = 1.5, most: float = 2.0, seed: int = 7) -> DataFrame:
    """How many copies of each document the mix takes.

    Every document of a source expects target / source_size copies. Those
    expectations are summed along the source's documents, shifted by one random
    offset per source, and a document is taken once for each whole number its
    stretch crosses. Documents are ordered by size, so long and short ones are
    drawn evenly and the taken size comes near the target. Ties are ordered by
    document, so a rerun takes the same ones.

    Returns one row per document: doc (the whole input row), size, source_size,
    target, copies. A document without words or of an empty source gets copies
    like any other, as long as its source has a target; an empty table gives no
    rows. Null sources form one source.
    """
    sized = docs.select(F.struct("*").alias("doc"), F.col("source").alias("source"),
                        size.alias("size"))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                        F.count("*").alias("docs"))
    order = [F.col("source").asc_nulls_last(), F.col("size"), F.col("doc.doc_id"),
             F.xxhash64("doc")]
    placed = with_position(sized, order, "place")
    targets = source_targets(sizes, weights, total, most).withColumnRenamed("source", "of")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    nth = F.col("place") - F.col("docs_before")
    copies = F.floor(nth * rate + offset) - F.floor((nth - 1) * rate + offset)
    targets = broadcast_if_small(targets, BROADCAST_SOURCES)
    return (placed.join(targets, F.col("source").eqNullSafe(F.col("of")))
            .select("doc", "size", "source_size", "target",
                    F.least(copies, F.ceil(rate)).alias("copies")))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents, told by document: words taken and its source's target."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("words"))
    return mix_sources(docs, F.col("words")).select(
        "doc.doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"), "copies", "doc.source")
