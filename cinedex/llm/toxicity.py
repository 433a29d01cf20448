"""Toxicity scores from a factorization machine over hashed terms."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinedex.llm import textunits as tu
from cinedex.llm.batches import filter_by_text, map_rows, read_table

# Labelled documents the model is fitted on, chosen by a hash; about as many for any table.
TRAINING_DOCS = 20_000
# Terms the model knows, the most telling ones first.
TERMS = 8_000
# G statistic from which a term's count differs between the labels by more than chance.
TELLING = 12.0
FACTORS = 4
STEPS = 150

_BETWEEN = np.ones(256, dtype=bool)
_BETWEEN[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False
_STEM = 5


def terms(text: str | None) -> np.ndarray:
    """Distinct hashes of a text's words and of their first five bytes.

    Stems let the model judge inflected and compound words it has not seen.
    """
    data = tu.LOWER[tu.utf8(text)]
    starts, ends = tu.word_spans(data, _BETWEEN)
    sums = tu.prefix_sums(data)
    stems = tu.span_hashes(sums, starts, np.minimum(starts + _STEM, ends)) ^ np.uint64(1)
    return tu.distinct(np.concatenate((tu.span_hashes(sums, starts, ends), stems)) >> np.uint64(1))


@dataclass
class FactorizationMachine:
    """bias + sum of weights + sum over pairs of terms of their factors' product."""

    known: np.ndarray  # sorted hashes; row i of weights and factors belongs to known[i]
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def features(self, text: str | None) -> np.ndarray:
        """Rows of the known terms in ``text``."""
        found = terms(text)
        if not len(self.known):
            return np.empty(0, dtype=np.int64)
        at = np.minimum(np.searchsorted(self.known, found), len(self.known) - 1)
        return at[self.known[at] == found]

    def score(self, text: str | None) -> float:
        """Probability that ``text`` is toxic."""
        at = self.features(text)
        own = self.factors[at]
        pairs = 0.5 * float((own.sum(0) ** 2 - (own ** 2).sum(0)).sum())
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[at].sum() + pairs, -30, 30))))


def fit(known: np.ndarray, rows: list[np.ndarray], labels: np.ndarray, factors: int = FACTORS,
        steps: int = STEPS, decay: float = 2e-4, rate: float = 0.05) -> FactorizationMachine:
    """Fit by Adam on all rows at once; ``rows`` has the known terms of each document."""
    rng = np.random.default_rng(3)
    at = np.concatenate([np.empty(0, np.int64), *rows])
    of = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    theta = np.zeros((len(known) + 1, factors + 1))  # weights first; the last row is the bias
    theta[:-1, 1:] = rng.normal(0, 0.05, (len(known), factors))
    first, second = np.zeros_like(theta), np.zeros_like(theta)

    def by(keys: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
        return np.stack([np.bincount(keys, v, size) for v in values.T], axis=1)

    for step in range(1, steps + 1):
        own = theta[at]
        sums = by(of, own, len(rows))
        squares = np.bincount(of, (own[:, 1:] ** 2).sum(1), len(rows))
        margin = theta[-1, 0] + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(1) - squares)
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) / len(rows)
        slope = np.concatenate((np.ones((len(at), 1)), sums[of, 1:] - own[:, 1:]), axis=1)
        gradient = np.zeros_like(theta)
        gradient[:-1] = by(at, slope * error[of, None], len(known)) + decay * theta[:-1]
        gradient[-1, 0] = error.sum()
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        theta -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return FactorizationMachine(known, float(theta[-1, 0]), theta[:-1, 0], theta[:-1, 1:])


def telling_terms(sample: DataFrame, limit: int = TERMS) -> np.ndarray:
    """The terms whose counts differ most between toxic and other documents."""
    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, other = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not other:
        return np.empty(0, dtype=np.uint64)

    def run(rows: dict[str, list]) -> dict[str, list]:
        found = [terms(t) for t in rows["text"]]
        labels = np.repeat(np.array(rows["toxic"], dtype=np.int64), [len(f) for f in found])
        keys, at = np.unique(np.concatenate(found).astype(np.int64), return_inverse=True)
        return {"term": keys, "toxic": np.bincount(at, labels).astype(np.int64),
                "docs": np.bincount(at)}

    counts = map_rows(sample, run, {"term": pa.int64(), "toxic": pa.int64(), "docs": pa.int64()})
    share = toxic / (toxic + other)

    def part(seen: str, expected: F.Column) -> F.Column:
        return F.when(F.col(seen) > 0, F.col(seen) * F.log(F.col(seen) / expected)).otherwise(0.0)

    best = (counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("docs").alias("docs"))
            .where("docs >= 4").withColumn("other", F.col("docs") - F.col("toxic"))
            .withColumn("g", 2 * (part("toxic", F.col("docs") * share)
                                  + part("other", F.col("docs") * (1 - share))))
            .where(F.col("g") >= TELLING).orderBy(F.desc("g"), "term").limit(limit))
    return np.sort(np.array([r["term"] for r in best.select("term").collect()], dtype=np.uint64))


def train(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS
          ) -> FactorizationMachine:
    """Fit on about ``training_docs`` labelled documents.

    ``labels`` has doc_id and toxic (0 or 1); a document with several labels
    counts as toxic if one says so. Without both labels every score is that of
    the commoner one.
    """
    one = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(
        F.max("toxic").cast("long").alias("toxic"))
    every = max(1, one.count() // training_docs)
    chosen = one.where(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(every)) == 0)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    known = telling_terms(sample)
    blank = FactorizationMachine(known, 0.0, np.zeros(len(known)), np.zeros((len(known), FACTORS)))

    def run(rows: dict[str, list]) -> dict[str, list]:
        return {"at": [blank.features(t) for t in rows["text"]], "toxic": rows["toxic"]}

    rows = map_rows(sample, run, {"at": pa.list_(pa.int32()), "toxic": pa.int64()}).toArrow()
    if not rows.num_rows:
        return FactorizationMachine(known, -5.0, blank.weights, blank.factors)
    lists = [np.asarray(at, dtype=np.int64) for at in rows["at"].to_pylist()]
    return fit(known, lists, rows["toxic"].to_numpy())


def score_documents(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """doc_id and score of every document; an empty or missing text gets the bias alone."""
    return map_rows(docs.select("doc_id", "text"), lambda rows: {
        "doc_id": rows["doc_id"], "score": [model.score(t) for t in rows["text"]]},
        {"doc_id": pa.int64(), "score": pa.float64()})


def drop_toxic(docs: DataFrame, model: FactorizationMachine, reject_from: float = 0.5) -> DataFrame:
    """``docs`` without those that score ``reject_from`` or more."""
    return filter_by_text(docs, lambda texts: [model.score(t) < reject_from for t in texts])


def held_out() -> F.Column:
    """Documents kept from training: one in five, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with a fifth of the labels held out of training."""
    docs = read_table(spark, folder, "documents")
    model = train(docs, read_table(spark, folder, "labels").where(~held_out()))
    return score_documents(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
