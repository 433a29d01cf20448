"""Periodic runs: stretches of a text that repeat the same few words over and over.

Comparing every position with every other takes the square of a text's length. Instead
a synchronising set is drawn for each doubling of the period: positions chosen by the
hashes around them, so that equal surroundings are chosen alike. Two neighbouring chosen
positions with equal surroundings propose their distance as a period, which is then
followed as far as it holds. Highly periodic regions would fill such a set with
positions; they belong to shorter periods, are known by then and are left out. Periods
of a few words are read off directly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinedex.llm import textunits as tu
from cinedex.llm.batches import map_rows

# A run repeats its period so often, and has so many words, at least.
REPEATS = 4
WORDS = 6
# Periods below this are read off by comparing each word with the one a period later.
FIRST_SCALE = 8
# Characters of text that are searched together.
AT_ONCE = 2_000_000

# Words between texts hash numbers from here on; a word of one byte hashes a number up to 256.
_PARTS = np.uint64(1 << 40)
_NONE = np.uint64(np.iinfo(np.uint64).max)


def _stretches(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last + 1 position of each stretch of true values."""
    edges = np.diff(np.concatenate(([False], same, [False])).astype(np.int8))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def _short_periods(words: np.ndarray) -> np.ndarray:
    """Runs of periods below ``FIRST_SCALE``: start, length, period."""
    found = [np.empty((0, 3), np.int64)]
    for period in range(1, min(FIRST_SCALE, len(words))):
        start, end = _stretches(words[period:] == words[:-period])
        length = end - start + period
        long = length >= max(WORDS, REPEATS * period)
        found.append(np.stack((start[long], length[long], np.full(long.sum(), period)), axis=1))
    runs = np.concatenate(found)
    # A run also repeats every multiple of its period; the smallest one is its own.
    _, first = np.unique(runs[:, :2], axis=0, return_index=True)
    return runs[first]


def synchronising_set(words: np.ndarray, sums: np.ndarray, scale: int, runs: np.ndarray) -> np.ndarray:
    """Positions chosen by their next ``2 * scale`` words alone, about one in ``scale``.

    A position is chosen if the lowest hash of ``scale`` words that begins up to ``scale``
    words later begins right there or exactly ``scale`` later. Words inside one of the ``runs`` of a
    period up to a quarter of ``scale`` don't count; any other stretch of ``3 * scale`` words
    has a chosen position among its first ``scale``.
    """
    at = np.arange(len(words) - scale + 1)
    names = tu.span_hashes(sums, at, at + scale)
    inside = runs[(runs[:, 2] <= scale // 4) & (runs[:, 1] >= scale)]
    marks = np.zeros(len(names) + 1, np.int64)
    np.add.at(marks, inside[:, 0], 1)
    np.add.at(marks, inside[:, 0] + inside[:, 1] - scale + 1, -1)
    names[np.cumsum(marks[:-1]) > 0] = _NONE
    lowest, width = names, 1
    while width < scale:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    lowest = np.minimum(lowest[:-1], lowest[1:])  # over scale + 1 beginnings
    ends = (names[:len(lowest)] == lowest) | (names[scale:scale + len(lowest)] == lowest)
    return np.flatnonzero(ends & (lowest != _NONE))


def _common(sums: np.ndarray, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many words after (``step`` 1) or before (-1) positions a < b are equal, by bisection."""
    low = np.zeros(len(a), np.int64)
    high = len(sums) - 1 - b if step > 0 else a.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        if step > 0:
            same = tu.span_hashes(sums, a, a + middle) == tu.span_hashes(sums, b, b + middle)
        else:
            same = tu.span_hashes(sums, a - middle, a) == tu.span_hashes(sums, b - middle, b)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def periodic_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """All runs among word hashes, by start and period: rows of start, length, period.

    A run is a stretch that repeats its smallest period at least ``REPEATS`` times, has at least
    ``WORDS`` words and cannot be extended. ``longest`` bounds the length of a run, if known.
    """
    runs = _short_periods(words)
    longest = len(words) if longest is None else longest
    sums = tu.prefix_sums(words)
    scale = FIRST_SCALE
    while REPEATS * scale <= longest:
        chosen = synchronising_set(words, sums, scale, runs)
        context = tu.span_hashes(sums, chosen, chosen + 2 * scale)
        order = np.argsort(context, kind="stable")
        a, b = chosen[order[:-1]], chosen[order[1:]]
        near = (context[order[:-1]] == context[order[1:]]) & (b - a >= scale) & (b - a < 2 * scale)
        a, b = a[near], b[near]
        before = _common(sums, a, b, -1)
        length = before + _common(sums, a, b, 1) + b - a
        found = np.stack((a - before, length, b - a), axis=1)[length >= REPEATS * (b - a)]
        runs = np.concatenate((runs, np.unique(found, axis=0)))
        scale *= 2
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _together(texts: list[str | None]) -> Iterator[list[str | None]]:
    """The texts in order, in groups of about ``AT_ONCE`` characters."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text or "")
        if size >= AT_ONCE:
            yield group
            group, size = [], 0
    if group:
        yield group


def _search(texts: list[str | None]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Words and runs of each text; all texts are searched as one, parted by words of their own."""
    split = [(t or "").encode("utf-8", "surrogatepass").split() for t in texts]
    sizes = np.array([len(words) for words in split])
    hashes = tu.word_hashes(np.frombuffer(b" ".join(w for words in split for w in words), np.uint8))
    ends = np.cumsum(sizes)
    parts = tu.mix(_PARTS + np.arange(len(texts), dtype=np.uint64))
    runs = periodic_runs(np.insert(hashes, ends, parts), int(sizes.max(initial=0)))
    first = ends - sizes + np.arange(len(texts))
    cuts = np.searchsorted(runs[:, 0], np.append(first, len(hashes) + len(texts)))
    for i, words in enumerate(split):
        yield words, runs[cuts[i]:cuts[i + 1]] - [first[i], 0, 0]


def _kept(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by one space, of each run only its first period."""
    if len(runs):
        marks = np.zeros(len(words) + 1, np.int64)
        np.add.at(marks, runs[:, 0] + runs[:, 2], 1)
        np.add.at(marks, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(marks[:-1]) == 0)]
    return b" ".join(words)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every text, and the text with each run cut to its first period.

    Words are parted by space and U+0009 to U+000D and numbered from 0. Returns one row per
    row of ``docs`` (doc_id, text; other columns are ignored): doc_id, runs (start, length and
    period, in words, by start and then period) and collapsed, the kept words joined by one
    space. A word goes if any run holds it after that run's first period. Missing, empty and
    short texts have no runs; an empty table gives no rows.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def collapse(rows: dict[str, list]) -> dict[str, list]:
        out: dict[str, list] = {"doc_id": rows["doc_id"], "runs": [], "collapsed": []}
        for group in _together(rows["text"]):
            for words, runs in _search(group):
                out["runs"].append([dict(zip(("start", "length", "period"), r)) for r in runs.tolist()])
                out["collapsed"].append(_kept(words, runs).decode("utf-8", "surrogatepass"))
        return out

    return map_rows(docs.select("doc_id", "text"), collapse, {
        "doc_id": pa.int64(), "runs": pa.list_(run), "collapsed": pa.string()})


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and checksums of all runs and of the kept text."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))

    def listed(r: Column) -> Column:
        return F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))

    found = collapse_runs(docs).withColumn("longest", longest)
    length = -F.col("longest.less")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", length.alias("length"),
        "longest.period", F.floor(1000 * length / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", listed), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
