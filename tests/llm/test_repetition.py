"""Periodic runs against a plain search on small made-up texts."""

import random

import numpy as np
import pytest

from cinedex.llm import repetition


def plain_runs(words):
    """Every run, by trying each period at each place."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j > i and j - i + period >= max(6, 4 * period):
                found.setdefault((i, j - i + period), period)
            i = max(j, i + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_collapse(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def texts():
    rng = random.Random(8)
    out = [None, "", " \n ", "a a a a a", "a a a a a a", "x " + "a b " * 4 + "a y", "é è " * 5 + "\x0bz z"]
    for _ in range(150):  # little variety, so periods nest and meet
        words = rng.choices("abc", k=rng.randint(0, 60))
        for _ in range(rng.randint(0, 4)):
            piece = rng.choices("abcdefgh", k=rng.randint(1, 45))
            words += (piece * 9)[:rng.randint(len(piece), 6 * len(piece))]
        if rng.random() < 0.3:
            words = words[:70] * rng.randint(3, 6) + words
        out.append(" ".join(words))
    return out


def test_runs_equal_a_plain_search(spark):
    rows = [(i, t, "x") for i, t in enumerate(texts())]
    docs = spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, runs string").repartition(2)
    got = repetition.collapse_runs(docs).collect()
    assert len(got) == len(rows) + 1
    for row in got:
        words = [w.decode() for w in (rows[row.doc_id][1] or "").encode().split()]
        expected = plain_runs(words)
        assert [tuple(r) for r in row.runs] == expected
        assert row.collapsed == plain_collapse(words, expected)
    assert sum(r.period >= 16 for row in got for r in row.runs) > 20


def test_a_synchronising_set_is_sparse_and_consistent():
    rng = np.random.default_rng(1)
    words = rng.integers(1, 2**60, 5000).astype(np.uint64)
    words[3000:3700] = words[1000:1700]
    chosen = repetition.synchronising_set(words, repetition.tu.prefix_sums(words), 16, np.empty((0, 3), np.int64))
    assert np.diff(chosen).max() <= 16 and len(chosen) < 5000 / 16 * 3
    inside = chosen[(chosen >= 1000) & (chosen < 1700 - 32)]
    assert set(inside + 2000) == set(chosen[(chosen >= 3000) & (chosen < 3700 - 32)])


def test_digests_of_no_runs_and_no_documents(spark, no_documents):
    assert repetition.run_digests(no_documents).count() == 0
    row = repetition.run_digests(spark.createDataFrame([(1, None)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (0, None, None, None, None)
    assert row.runs_sha256 == row.collapsed_sha256 == pytest.importorskip("hashlib").sha256(b"").hexdigest()


def test_a_very_long_text(spark):
    words = [f"w{i}" for i in range(40_000)] + [f"v{i}" for i in range(30_000)] * 5
    found = repetition.collapse_runs(spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")).first()
    assert [tuple(r) for r in found.runs] == [(40_000, 150_000, 30_000)]
    assert found.collapsed.count(" ") == 69_999


def test_runs_never_cross_texts(spark):
    docs = spark.range(300).selectExpr("id AS doc_id", "trim(repeat(char(33 + id % 90) || ' ', 7)) AS text").coalesce(1)
    same = docs.selectExpr("doc_id", "'| | | | | | |' AS text")
    for rows in (docs, same):
        assert {tuple(map(tuple, r.runs)) for r in repetition.collapse_runs(rows).collect()} == {((0, 7, 1),)}
