"""Benchmark decontamination by greedy string tiling."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinedex.llm import textunits as tu
from cinedex.llm.batches import filter_by_text, map_rows, read_table
from cinedex.session import materialize

# Shortest match, in words.
TILE = 5
# Share of a benchmark text's words that a document must hold.
COVERAGE = 0.75
# Benchmark text searched for in one pass over the documents, in bytes.
BLOCK_BYTES = 16_000_000


def _runs(seeds: np.ndarray, places: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where ``count`` seeds follow one another, and a hash of each such run."""
    first = np.arange(max(0, len(places) - count + 1))
    first = first[places[first + count - 1] - places[first] == count - 1]
    return places[first], tu.span_hashes(tu.prefix_sums(seeds), first, first + count)


def tiles(doc: np.ndarray, item: np.ndarray, size: int = TILE) -> list[tuple[int, int, int]]:
    """Longest non-overlapping matches between the seeds of a document and of a benchmark text.

    A seed is a hash of ``size`` words. The longest run of seeds in both is found by
    bisection over its length, comparing hashes of all runs of a length, and marked; seeds that
    touch marked words go, and so on until none is left in both. Ties go to the match that comes
    first in the benchmark text, then in the document. Returns (document place, benchmark
    place, words). Memory grows with the two texts, not with their pairs of equal seeds.
    """
    item_at = np.arange(len(item))
    doc_at = np.flatnonzero(np.isin(doc, item))
    doc, found, most = doc[doc_at], [], len(item)
    while len(doc_at) and len(item_at):
        low, high, best = 0, min(most, len(doc_at), len(item_at)), None
        while low < high:
            count = (low + high + 1) // 2
            (i_at, i_names), (d_at, d_names) = _runs(item, item_at, count), _runs(doc, doc_at, count)
            same = np.flatnonzero(np.isin(i_names, d_names))
            if len(same):
                low, best = count, (int(d_at[np.argmax(d_names == i_names[same[0]])]), int(i_at[same[0]]))
            else:
                high = count - 1
        if best is None:
            break
        (i, j), most, n = best, low, low + size - 1
        found.append((i, j, n))
        free = (doc_at + size <= i) | (doc_at >= i + n)
        doc, doc_at = doc[free], doc_at[free]
        free = (item_at + size <= j) | (item_at >= j + n)
        item, item_at = item[free], item_at[free]
    return found


class Benchmark:
    """The seeds of a block of benchmark texts, sorted by hash."""

    def __init__(self, items: list[tuple[int, str | None]], size: int = TILE) -> None:
        self.ids = [i for i, _ in items]
        words = [tu.word_hashes(tu.LOWER[tu.utf8(text)]) for _, text in items]
        self.lengths = np.array([len(w) for w in words], dtype=np.int64)
        self.seeds = [tu.window_hashes(w, size) for w in words]
        hashes = np.concatenate([np.empty(0, np.uint64), *self.seeds])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.item = np.repeat(np.arange(len(items)), [len(s) for s in self.seeds])[order]
        self.size = size
        # Texts shorter than a tile, by length: the hash of all their words, sorted, and the items.
        self.short: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for length in range(1, size):
            of = np.flatnonzero(self.lengths == length)
            if len(of):
                whole = np.concatenate([tu.window_hashes(words[i], length) for i in of])
                order = np.argsort(whole, kind="stable")
                self.short[length] = whole[order], of[order]

    def matches(self, text: str | None, coverage: float) -> Iterator[tuple[int, int, int]]:
        """(item, tiled words, number of tiles) of every item that ``text`` covers."""
        words = tu.word_hashes(tu.LOWER[tu.utf8(text)])
        for length, (whole, items) in self.short.items():
            runs = tu.distinct(tu.window_hashes(words, length))
            first, last = np.searchsorted(whole, runs, "left"), np.searchsorted(whole, runs, "right")
            for at in np.flatnonzero(last > first):
                yield from ((int(one), length, 1) for one in items[first[at]:last[at]])
        seeds = tu.window_hashes(words, self.size)
        # Each place of the benchmark has one seed, so it comes up once at most.
        known = tu.distinct(seeds)
        first = np.searchsorted(self.hashes, known, "left")
        count = np.searchsorted(self.hashes, known, "right") - first
        at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        items, held = np.unique(self.item[at], return_counts=True)
        # Even apart from each other, fewer seeds can't cover enough.
        for one in items[self.size * held >= coverage * self.lengths[items]]:
            found = tiles(seeds, self.seeds[one], self.size)
            tiled = sum(n for _, _, n in found)
            if tiled >= coverage * self.lengths[one]:
                yield int(one), tiled, len(found)


def benchmark_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[Benchmark]:
    """The benchmark in blocks of about ``block_bytes``, each read when it is needed."""
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield Benchmark([(r["item_id"], r["text"]) for r in rows.select("item_id", "text").collect()])


def find_contamination(docs: DataFrame, benchmark: DataFrame,
                       coverage: float = COVERAGE) -> DataFrame:
    """Every document that holds a benchmark text, in whatever order its passages come.

    Returns one row per document and benchmark text it covers: doc_id, item_id,
    covered (share of the benchmark text's words), tiled_words, n_tiles. Words
    are compared with A-Z lower-cased. A benchmark text of fewer than five words must
    be held word for word. Missing and empty texts match nothing; without a match
    there are no rows.
    """
    fields = {"doc_id": pa.int64(), "item_id": pa.int64(), "covered": pa.float64(),
              "tiled_words": pa.int64(), "n_tiles": pa.int64()}

    def search(block: Benchmark) -> DataFrame:
        def run(rows: dict[str, list]) -> dict[str, list]:
            found = [(doc, block.ids[i], words / int(block.lengths[i]), words, n)
                     for doc, text in zip(rows["doc_id"], rows["text"], strict=True)
                     for i, words, n in block.matches(text, coverage)]
            return {name: [f[k] for f in found] for k, name in enumerate(fields)}

        return map_rows(docs.select("doc_id", "text"), run, fields)

    found: list[DataFrame] = []
    for block in benchmark_blocks(benchmark):
        if found:  # writes what the block before found, and lets go of it
            found[-1] = materialize(found[-1], "contamination")
        found.append(search(block))
    return reduce(DataFrame.unionByName, found)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame,
                      coverage: float = COVERAGE) -> DataFrame:
    """``docs`` without the documents that ``find_contamination`` would name."""
    for i, block in enumerate(benchmark_blocks(benchmark)):
        docs = filter_by_text(materialize(docs, "decontaminated") if i else docs, lambda texts, block=block: [
            next(block.matches(t, coverage), None) is None for t in texts])
    return docs


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold at least three quarters of a benchmark text."""
    return find_contamination(read_table(spark, folder, "documents"),
                              read_table(spark, folder, "benchmark"))
