"""Language identification of mixed text: per-word scores, joined by Viterbi."""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinedex.llm.batches import map_rows, read_table

# Labelled documents the letter statistics come from, chosen by a hash.
TRAINING_DOCS = 20_000
BUCKETS = 1 << 15
# What a change of language inside a text costs, in log-likelihood.
SWITCH = 24.0
# A language is a candidate for a script that holds this share of its letters.
SCRIPT_SHARE = 0.01

# First code points of letter ranges, and the script each range belongs to.
SCRIPT_RANGES = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"),
    (0x0590, "hebrew"), (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "thai"),
    (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"),
    (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"),
    (0x3100, "other"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"),
    (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"),
)
SCRIPTS = tuple(dict.fromkeys(name for _, name in SCRIPT_RANGES))
_STARTS = np.array([start for start, _ in SCRIPT_RANGES])
_SCRIPT = np.array([SCRIPTS.index(name) for _, name in SCRIPT_RANGES])


@cache
def _is_letter() -> np.ndarray:
    """Which code points are letters."""
    size = sys.maxunicode + 1
    return np.fromiter((chr(c).isalpha() for c in range(size)), bool, size)


def letters(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram buckets and scripts of all letters, and where each word begins.

    A word is a run of letters; a trigram is a letter with its neighbours in the word.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    is_letter = _is_letter()[points]
    padded = np.concatenate(([0], np.where(is_letter, points, 0), [0])).astype(np.uint32)
    middle = padded[1:-1]
    mixed = (padded[:-2] * np.uint32(0x9E3779B1) ^ middle * np.uint32(0x85EBCA77)
             ^ padded[2:] * np.uint32(0xC2B2AE3D))
    mixed ^= mixed >> np.uint32(15)
    buckets = (mixed * np.uint32(0x27D4EB2F) >> np.uint32(17)).astype(np.int64)[is_letter]
    begins = np.flatnonzero((padded[:-2] == 0)[is_letter])
    scripts = _SCRIPT[np.searchsorted(_STARTS, points[is_letter], "right") - 1]
    return buckets, scripts, begins


def viterbi(scores: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The language of every word: the best path when each change costs ``switch``.

    ``scores`` has a row per word and a column per language. A text stays with
    its best language when no stretch of words favours another one by more than
    half the cost: leaving for it can't pay then, and the search is skipped.
    """
    best = int(scores.sum(0).argmax())
    gain = np.concatenate((np.zeros((1, scores.shape[1])), np.cumsum(scores - scores[:, [best]], 0)))
    if (gain - np.minimum.accumulate(gain, 0)).max() <= switch / 2:
        return np.full(len(scores), best)
    # Plain lists: with a handful of languages they are ten times as fast as arrays.
    stay = list(range(scores.shape[1]))
    total, came = [0.0] * len(stay), []
    for row in scores.tolist():
        top = max(total)
        floor = top - switch
        if min(total) < floor:
            leader = total.index(top)
            came.append([leader if value < floor else i for i, value in enumerate(total)])
            total = [(floor if value < floor else value) + own
                     for value, own in zip(total, row, strict=True)]
        else:
            came.append(stay)
            total = [value + own for value, own in zip(total, row, strict=True)]
    path = [total.index(max(total))]
    for back in came[:0:-1]:
        path.append(back[path[-1]])
    return np.array(path[::-1])


@dataclass
class LanguageModel:
    """Log-likelihood of every trigram bucket, and the scripts each language uses."""

    languages: list[str]
    logs: np.ndarray  # bucket x language
    uses: np.ndarray  # script x language

    def spans(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Language index and number of letters of every word."""
        buckets, scripts, begins = letters(text)
        if not len(begins) or not self.languages:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        scores = np.add.reduceat(self.logs[buckets], begins, axis=0)
        candidates = self.uses[scripts[begins]]
        scores = np.where(candidates | ~candidates.any(1, keepdims=True), scores,
                          scores.min(1, keepdims=True) - SWITCH)
        return viterbi(scores), np.diff(np.append(begins, len(buckets)))

    def predict(self, text: str | None) -> tuple[str, float, list[dict]]:
        """The language of most letters, their share, and the stretches of the text."""
        path, sizes = self.spans(text)
        if not len(path):
            return "und", 0.0, []
        share = np.bincount(path, sizes, len(self.languages)) / sizes.sum()
        edges = np.concatenate(([0], np.flatnonzero(np.diff(path)) + 1, [len(path)]))
        stretches = [{"lang": self.languages[path[a]], "words": int(b - a)}
                     for a, b in zip(edges, edges[1:])]
        return self.languages[int(share.argmax())], float(share.max()), stretches


def train(docs: DataFrame, training_docs: int = TRAINING_DOCS) -> LanguageModel:
    """Letter statistics of each language from about ``training_docs`` documents.

    ``docs`` has text and lang; rows without a lang teach nothing. Buckets past
    ``BUCKETS`` count letters by script.
    """
    known = docs.where("lang is not null").select("text", "lang")
    every = max(1, known.count() // training_docs)
    sample = known.where(F.pmod(F.xxhash64("text", F.lit(5)), F.lit(every)) == 0)

    def run(rows: dict[str, list]) -> dict[str, list]:
        out: dict[str, list] = {"lang": [], "bucket": [], "n": []}
        for lang in sorted(set(rows["lang"])):
            found = [letters(t) for t, of in zip(rows["text"], rows["lang"], strict=True) if of == lang]
            counts = np.bincount(np.concatenate([np.concatenate((b, s + BUCKETS)) for b, s, _ in found]),
                                 minlength=1)
            seen = np.flatnonzero(counts)
            out["lang"] += [lang] * len(seen)
            out["bucket"] += seen.tolist()
            out["n"] += counts[seen].tolist()
        return out

    counts = (map_rows(sample, run, {"lang": pa.string(), "bucket": pa.int64(), "n": pa.int64()})
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).collect())
    languages = sorted({r["lang"] for r in counts})
    table = np.zeros((BUCKETS + len(SCRIPTS), len(languages)))
    for row in counts:
        table[row["bucket"], languages.index(row["lang"])] = row["n"]
    seen, scripts = table[:BUCKETS] + 0.5, table[BUCKETS:]
    return LanguageModel(languages, np.log(seen / seen.sum(0)).astype(np.float32),
                         scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(0), 1))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every document and of its stretches.

    Returns doc_id, lang_pred, score (share of letters in that language) and
    stretches, an array of (lang, words) in text order. A text that is missing or
    has no letter is ``und`` with score 0 and no stretches.
    """
    stretch = pa.struct([("lang", pa.string()), ("words", pa.int64())])

    def run(rows: dict[str, list]) -> dict[str, list]:
        found = [model.predict(t) for t in rows["text"]]
        return {"doc_id": rows["doc_id"], "lang_pred": [f[0] for f in found],
                "score": [f[1] for f in found], "stretches": [f[2] for f in found]}

    return map_rows(docs.select("doc_id", "text"), run, {
        "doc_id": pa.int64(), "lang_pred": pa.string(), "score": pa.float64(),
        "stretches": pa.list_(stretch)})


def held_out() -> F.Column:
    """Documents kept from training: one in four, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, with a quarter held out of training."""
    docs = read_table(spark, folder, "documents")
    return identify(docs, train(docs.where(~held_out()))).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score",
        F.size("stretches").cast("long").alias("n_stretches"))
