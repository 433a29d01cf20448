"""Quality scores from subword embeddings: a text is the mean of its words' and character runs' vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinedex.llm import textunits as tu
from cinedex.llm.batches import map_rows, read_table

# Labelled documents the model is fitted on, chosen by a hash; about as many for any table.
TRAINING_DOCS = 4_000
# Vectors that the hashed units share, and their length.
BUCKETS = 1 << 15
SIZE = 8
# Bytes of the character runs.
GRAMS = (3, 4)
EPOCHS = 5

_OTHER_BITS = np.uint64(20)


def units(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's units and the share of each; none for a text without words.

    Units are words as written, pairs of neighbouring words and runs of 3 and 4 bytes inside
    words. A pair is hashed by how its words differ, so all immediate repetitions are one unit.
    """
    data = tu.utf8(text)
    starts, ends = tu.word_spans(data)
    if not len(starts):
        return np.empty(0, np.int64), np.empty(0)
    sums = tu.prefix_sums(data)
    words = tu.span_hashes(sums, starts, ends)
    found = [words, tu.mix(words[1:] - words[:-1] + np.uint64(1))]
    spaces = np.concatenate(([0], np.cumsum(tu.IS_SPACE[data])))
    for size in GRAMS:
        at = np.arange(max(0, len(data) - size + 1))
        at = at[spaces[at + size] == spaces[at]]
        found.append(tu.span_hashes(sums, at, at + size) << _OTHER_BITS)
    counts = np.bincount((np.concatenate(found) >> np.uint64(40)).astype(np.int64) % BUCKETS, minlength=BUCKETS)
    at = np.flatnonzero(counts)
    return at, counts[at] / counts.sum()


@dataclass
class SubwordClassifier:
    """softmax(mean of unit vectors @ output + bias) over the labels 0 and 1."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, at: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The text's vector and the probability of each label."""
        mean = share @ self.vectors[at]
        margins = mean @ self.output + self.bias
        odds = np.exp(margins - margins.max())
        return mean, odds / odds.sum()

    def score(self, text: str | None) -> float:
        """Probability of label 1."""
        return float(self.probabilities(*units(text))[1][1])


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = EPOCHS,
        rate: float = 4.0) -> SubwordClassifier:
    """Stochastic gradient descent, one text at a time, with a rate that falls to zero."""
    rng = np.random.default_rng(7)
    share = (np.bincount(labels, minlength=2) + 0.5) / (len(labels) + 1)
    model = SubwordClassifier(rng.uniform(-1 / SIZE, 1 / SIZE, (BUCKETS, SIZE)), np.zeros((SIZE, 2)), np.log(share))
    steps = epochs * len(rows)
    for step in range(steps):
        if step % len(rows) == 0:
            order = rng.permutation(len(rows))
        i = order[step % len(rows)]
        at, shares = rows[i]
        mean, error = model.probabilities(at, shares)
        error[labels[i]] -= 1
        error *= rate * (1 - step / steps)
        back = model.output @ error
        model.output -= np.outer(mean, error)
        model.bias -= 0.01 * error
        model.vectors[at] -= np.outer(shares, back)
    return model


def train(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> SubwordClassifier:
    """Fit on about ``training_docs`` labelled documents.

    ``labels`` has doc_id and quality (0 or 1); a document with several labels counts as good only
    if all say so. Without labels every score is one half.
    """
    one = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.min("quality").cast("long").alias("quality"))
    every = max(1, one.count() // training_docs)
    chosen = one.where(F.pmod(F.xxhash64("doc_id", F.lit(13)), F.lit(every)) == 0)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def run(rows: dict[str, list]) -> dict[str, list]:
        found = [units(t) for t in rows["text"]]
        return {"doc_id": rows["doc_id"], "quality": rows["quality"], "at": [a.astype(np.int32) for a, _ in found],
                "share": [s.astype(np.float32) for _, s in found]}

    told = map_rows(sample, run, {"doc_id": pa.int64(), "quality": pa.int64(), "at": pa.list_(pa.int32()),
                                  "share": pa.list_(pa.float32())}).toArrow().sort_by("doc_id")
    rows = [(a.values.to_numpy(), s.values.to_numpy()) for a, s in zip(told["at"], told["share"], strict=True)]
    return fit(rows, told["quality"].to_numpy())


def score_documents(docs: DataFrame, model: SubwordClassifier) -> DataFrame:
    """doc_id and score of every document; an empty or missing text gets the share of good ones."""
    return map_rows(docs.select("doc_id", "text"), lambda rows: {
        "doc_id": rows["doc_id"], "score": [model.score(t) for t in rows["text"]]},
        {"doc_id": pa.int64(), "score": pa.float64()})


def held_out() -> F.Column:
    """Documents kept from training: one in five, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, with a fifth of the labels held out of training."""
    docs = read_table(spark, folder, "documents")
    model = train(docs, read_table(spark, folder, "labels").where(~held_out()))
    return score_documents(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
