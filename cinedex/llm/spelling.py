"""Spelling variants: words of a corpus that differ by one inserted, deleted or replaced character.

Words are indexed by pairs of neighbouring characters (grams), rarest first. One change
touches at most one of two grams that don't overlap, so each word chooses two such grams
among its rarest, its pivots, and looks for them among the rarest grams of other words.
What lies on the far side of an untouched gram is untouched too, and of the rest at least
one half; both are part of what has to match, so frequent grams bring few words together.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinedex.llm.batches import map_rows
from cinedex.session import materialize

# Words are runs of these characters, of so many at least, and occur so often.
LETTERS = r"a-zÀ-ÿ"
LEAST_LENGTH = 7
LEAST_COUNT = 2
# How many times as frequent as a word its usual form is.
USUAL = 10


def word_counts(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """word and n, its number of occurrences in all texts; A-Z are lower-cased, nothing else."""
    pattern = re.compile(f"[{LETTERS}]{{{least_length},}}")

    def count(rows: dict[str, list]) -> dict[str, list]:
        seen: Counter[str] = Counter()
        for text in rows["text"]:  # bytes.lower() changes A-Z alone
            seen.update(pattern.findall((text or "").encode("utf-8", "replace").lower().decode("utf-8")))
        return {"word": list(seen), "n": list(seen.values())}

    counted = map_rows(docs.select("text"), count, {"word": pa.string(), "n": pa.int64()})
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def gram_counts(words: DataFrame) -> dict[str, int]:
    """In how many places each gram occurs; the letters allow for 90 * 90 grams at most."""
    def count(rows: dict[str, list]) -> dict[str, list]:
        seen = Counter(w[i:i + 2] for w in rows["word"] for i in range(len(w) - 1))
        return {"gram": list(seen), "n": list(seen.values())}

    counted = map_rows(words.select("word"), count, {"gram": pa.string(), "n": pa.int64()})
    return {r["gram"]: r["n"] for r in counted.groupBy("gram").agg(F.sum("n").alias("n")).collect()}


def rare_grams(word: str, grams: dict[str, int]) -> tuple[list[int], tuple[int, int]]:
    """Positions of a word's rarest grams, and those of its two pivots.

    The three rarest always hold two that don't overlap; those with the fewest occurrences
    are the pivots. A gram as rare as the third one counts in all of its places.
    """
    order = sorted((grams[word[i:i + 2]], word[i:i + 2], i) for i in range(len(word) - 1))
    last = order[2][:2]
    pivots = min((a[0] + b[0], a[2], b[2]) for a, b in combinations(sorted(order[:3], key=lambda g: g[2]), 2)
                 if b[2] - a[2] >= 2)
    return [i for n, gram, i in order if (n, gram) <= last], pivots[1:]


def _keys(word: str, at: int, size: int, side: str) -> Iterator[str]:
    """What a word shares with one whose only difference lies right of the gram at ``at``.

    ``size`` stands for the lengths 2 * size and 2 * size + 1. At least 2 * size - 3 - at
    characters are common to what follows the gram in both words but for one; either the
    first half of them is unchanged, or the other half at the end of the word.
    """
    kept = at + 2
    rest = max(0, 2 * size - 1 - kept)
    yield f"{side}{size},{at},{word[:kept + rest // 2]}"
    if rest:
        yield f"{side}{size},{at},{word[:kept]},{word[len(word) - rest + rest // 2:]}"


def _meeting_points(words: DataFrame, grams: dict[str, int], pivots: bool) -> DataFrame:
    """word, n and key, once for each of a word's keys: those of its pivots or of all its rarest grams.

    A change right of the left pivot leaves that one alone, any other leaves the right one
    alone, so each pivot is looked up from one side. A word looks for words of any size that one
    change can lead to, and is found under its own.
    """
    def run(rows: dict[str, list]) -> dict[str, list]:
        out: dict[str, list] = {"key": [], "word": [], "n": []}
        for word, n in zip(rows["word"], rows["n"], strict=True):
            back, length = word[::-1], len(word)
            rare, (left, right) = rare_grams(word, grams)
            if pivots:
                keys = {k for size in {(length - 1) // 2, length // 2, (length + 1) // 2}
                        for k in (*_keys(word, left, size, "<"), *_keys(back, length - 2 - right, size, ">"))}
            else:
                keys = {k for i in rare for k in (*_keys(word, i, length // 2, "<"),
                                                  *_keys(back, length - 2 - i, length // 2, ">"))}
            out["key"] += keys
            out["word"] += [word] * len(keys)
            out["n"] += [n] * len(keys)
        return out

    found = map_rows(words, run, {"key": pa.string(), "word": pa.string(), "n": pa.int64()})
    return found.select(F.xxhash64("key").alias("key"), "word", "n")


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of words (word, n) one change apart, in both directions: word, n, near, near_n.

    Words have four characters at least.
    """
    grams = gram_counts(words)
    index = _meeting_points(words, grams, pivots=False).select("key", F.col("word").alias("near"),
                                                               F.col("n").alias("near_n"))
    pairs = _meeting_points(words, grams, pivots=True).join(index, "key").where(
        (F.abs(F.length("word") - F.length("near")) <= 1) & (F.levenshtein("word", "near", 1) == 1))
    one = F.struct("word", "n")
    other = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"))
    once = pairs.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).distinct()
    both = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    return once.select(F.explode(both).alias("p")).select(
        F.col("p.a.word").alias("word"), F.col("p.a.n").alias("n"),
        F.col("p.b.word").alias("near"), F.col("p.b.n").alias("near_n"))


def _roots(forms: DataFrame, most: int) -> DataFrame:
    """word and root, the end of its chain of forms (word, form).

    Each form is ``USUAL`` times as frequent as the word before it, so chains have as many
    steps as the largest count has digits; every round doubles the steps taken.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    taken = 1
    while USUAL ** taken * LEAST_COUNT <= most:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root")), "roots")
        taken *= 2
    return roots


def group_variants(docs: DataFrame) -> DataFrame:
    """The usual spelling of every word of the texts.

    Returns one row per word of at least ``LEAST_LENGTH`` letters that occurs ``LEAST_COUNT`` times
    or more: word, n (occurrences), n_near (words one change apart), form and form_n (of those the
    most frequent one, the first in code point order among equals, if it occurs at least ``USUAL``
    times as often; else null) and root (where following the forms ends; the word itself without
    one). Missing and empty texts have no words; repeated rows count each time; only the column
    text is read, so others may have any name.
    """
    words = materialize(word_counts(docs), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= USUAL * F.col("n")
    told = materialize(near.select("word", "n_near", F.when(usual, F.col("best.form")).alias("form"),
                                   F.when(usual, -F.col("best.less")).alias("form_n")), "near-words")
    roots = _roots(told.where("form is not null"), words.agg(F.max("n")).first()[0] or 0)
    return words.join(told, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
