"""From raw documents to a training mix, one filter after another.

STAGES lists the steps in order. Each takes the documents that the step before
kept and returns documents with the same columns; the last one returns the mix.
Documents may have any further columns. Those without text or words count as harmless and
unlike any other; repeated rows are near duplicates of each other, so one stays. Without
documents, every step returns none.
``run`` applies them all and writes every step's result to the shared folder, so a
lost executor costs no earlier step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinedex.llm import contamination, mixing, near_duplicates, secrets, toxicity
from cinedex.llm.batches import read_table
from cinedex.session import materialize


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are likelier toxic than not, as the labels mark it."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, read_table(spark, folder, "labels")))


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return near_duplicates.keep_one_per_group(docs)


def remove_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold most of a benchmark text."""
    return contamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets inside the texts; every document stays."""
    redacted = secrets.redact(docs)
    return redacted.withColumn("n_chars", F.coalesce(
        F.char_length("text").cast(docs.schema["n_chars"].dataType), "n_chars")).select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as its source's target asks for.

    Copies are numbered in a column ``copy``, or ``copy_2`` and so on where documents have that one.
    """
    taken = {c.lower() for c in docs.columns}
    number = next(c for c in ("copy", *(f"copy_{i}" for i in range(2, len(taken) + 3))) if c not in taken)
    mixed = mixing.mix_sources(docs, mixing.word_count(F.col("text")))
    copies = mixed.where("copies > 0").select("doc", F.explode(F.sequence(
        F.lit(1), F.col("copies").cast("int"))).alias("number"))
    return copies.select("doc.*", F.col("number").alias(number))


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", keep_one_near_duplicate),
    ("benchmark_decontamination", remove_benchmark_texts),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_by_source),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
