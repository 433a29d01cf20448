"""Quality rules line by line, then a verdict on what is left of each document."""

from __future__ import annotations

import re
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinedex.llm import textunits as tu
from cinedex.llm.batches import map_rows, read_table
from cinedex.session import materialize

SYMBOLS = "#*$%&|<>"
SEPARATORS = frozenset({"|", ">", ">>", "»", "›", "·", "•", "/", "-", "::"})
# A line of at most this many words is boilerplate if this many unlike texts hold it.
BOILERPLATE_WORDS = 30
BOILERPLATE_TEXTS = 20
# Odd factors that each order a text's shingles differently, two for each comparison of
# texts; see ``shared_lines``.
ORDERS = tuple((0x9E3779B97F4A7C15 ** n % (1 << 64), 0xC2B2AE3D27D4EB4F ** n % (1 << 64)) for n in range(1, 7))
# A document must keep this share of its own words, which boilerplate is not.
KEEP_SHARE = 0.5

_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[list(SYMBOLS.encode())] = True
_NUMBER = re.compile(r"[0-9]+")
_MARKED_END = re.compile(r"[!?#*$%&|<>]{2,}(?!\S)")


def line_key(words: list[str]) -> int:
    """The same number for lines that differ only in case, spaces and numbers."""
    plain = _NUMBER.sub("0", " ".join(words).lower())
    return int.from_bytes(blake2b(plain.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def line_fault(line: str, words: list[str], boilerplate: frozenset[int] = frozenset()) -> str | None:
    """The rule that a line of these words breaks, or None.

    navigation: a quarter of the words are separators. punctuation: a third of
    the words end in a run of marks or symbols, as no sentence does. repetition:
    a third of the words repeat the word before. boilerplate: a phrase of site
    furniture. Ordinary lines may be short and may end without a full stop, so
    titles and list items stay.
    """
    if len(words) >= 4 and 4 * sum(map(words.count, SEPARATORS.intersection(words))) >= len(words):
        return "navigation"
    if len(words) >= 3 and 3 * len(_MARKED_END.findall(line)) >= len(words):
        return "punctuation"
    if len(words) >= 6 and 3 * sum(map(str.__eq__, words, words[1:])) >= len(words):
        return "repetition"
    if boilerplate and len(words) <= BOILERPLATE_WORDS and line_key(words) in boilerplate:
        return "boilerplate"
    return None


def repeated_words(words: np.ndarray, size: int = 5) -> int:
    """Words inside a run of ``size`` words that the text holds more than once."""
    windows = tu.window_hashes(words, size)
    if not len(windows):
        return 0
    order = np.argsort(windows, kind="stable")
    same = np.concatenate(([False], windows[order[1:]] == windows[order[:-1]], [False]))
    repeated = np.zeros(len(windows), dtype=bool)
    repeated[order] = same[:-1] | same[1:]
    cover = np.zeros(len(words) + 1, dtype=np.int64)
    starts = np.flatnonzero(repeated)
    cover[starts] += 1
    np.subtract.at(cover, starts + size, 1)
    return int((np.cumsum(cover[:-1]) > 0).sum())


def clean_text(text: str | None, boilerplate: frozenset[int] = frozenset()) -> dict[str, object]:
    """Counts of one text, its lines that pass, and the verdict.

    ``boilerplate`` holds the keys of the text's lines that many other texts share.
    """
    text = text or ""
    data = tu.utf8(text)
    starts, ends = tu.word_spans(data)
    words = tu.span_hashes(tu.prefix_sums(data), starts, ends)
    seen: set[str] = set()
    passed, duplicates, faults, own, left = [], 0, 0, 0, 0
    for line in text.split("\n"):
        line_words = line.split()
        if line in seen and line.strip(" \t\n\v\f\r"):
            duplicates += 1
        seen.add(line)
        fault = line_fault(line, line_words, boilerplate) if line_words else None
        if fault != "boilerplate":
            own += len(line_words)
        if fault:
            faults += 1
        else:
            passed.append(line)
            left += len(line_words)
    repeats = repeated_words(words)
    failed = len(words) < 10 or 100 * repeats > 20 * len(words)
    return {
        "n_words": len(words),
        "word_chars": int(((data & 0xC0) != 0x80).sum() - tu.IS_SPACE[data].sum()),
        "n_symbols": int(_IS_SYMBOL[data].sum()),
        "n_dup_lines": duplicates,
        "n_repeat_words": repeats,
        "n_failed_lines": faults,
        "base_failed": failed,
        "kept": not failed and left > 0 and left >= KEEP_SHARE * own,
        "cleaned": "\n".join(passed),
    }


def short_lines(rows: dict[str, list]) -> dict[str, list]:
    """Per text with words: its distinct short lines, and its first shingles by each pair of orders."""
    out: dict[str, list] = {"text_key": [], "lines": [], **{f"first_{i}": [] for i in range(len(ORDERS))}}
    for key, text in zip(rows["text_key"], rows["text"], strict=True):
        words = tu.word_hashes(tu.LOWER[tu.utf8(text)])
        if not len(words):
            continue
        shingles = tu.window_hashes(words, min(5, len(words)))
        out["text_key"].append(key)
        out["lines"].append(list({line_key(w) for w in map(str.split, text.split("\n"))
                                  if 0 < len(w) <= BOILERPLATE_WORDS}))
        for i, pair in enumerate(ORDERS):
            firsts = np.array([(shingles * np.uint64(factor)).min() for factor in pair])
            out[f"first_{i}"].append(int(tu.window_hashes(firsts, 2).view(np.int64)[0]))
    return out


def shared_lines(texts: DataFrame, min_texts: int = BOILERPLATE_TEXTS) -> DataFrame:
    """The boilerplate lines of every text that has any: text_key and boilerplate, their keys.

    ``texts`` has text_key and text. A line is boilerplate if at least ``min_texts``
    unlike texts hold it. Copies and near copies share all their lines, however
    ordinary, so they are counted as one text: of the texts whose shingles begin with the
    same one in both orders of a pair, for any pair, only one counts. Near copies nearly
    always agree in some pair; other texts seldom do, unless they hold little but shared lines.
    """
    firsts = [f"first_{i}" for i in range(len(ORDERS))]
    fields = {"text_key": pa.int64(), "lines": pa.list_(pa.int64()), **dict.fromkeys(firsts, pa.int64())}
    found = materialize(map_rows(texts, short_lines, fields), "short-lines")
    unlike = found.select(*firsts, "text_key")
    for i, first in enumerate(firsts):
        rest = [*firsts[i + 1:], "text_key"]
        unlike = unlike.groupBy(first).agg(F.min(F.struct(*rest)).alias("one")).select("one.*")
    held = found.select("text_key", F.explode("lines").alias("line")).distinct()
    common = held.join(unlike, "text_key", "left_semi").groupBy("line").count().where(F.col("count") >= min_texts)
    return held.join(common.select("line"), "line").groupBy("text_key").agg(F.collect_list("line").alias("boilerplate"))


def clean_documents(docs: DataFrame, min_texts: int = BOILERPLATE_TEXTS) -> DataFrame:
    """Counts, verdict and cleaned text of every document.

    Returns one row per document. Short lines that at least ``min_texts`` unlike texts
    share are removed as boilerplate, in any language. A missing text counts as an empty
    one, which fails for having fewer than ten words; repeated rows each get a row; an
    empty table gives no rows.
    """
    fields = {"doc_id": pa.int64(), "n_words": pa.int64(), "word_chars": pa.int64(),
              "n_symbols": pa.int64(), "n_dup_lines": pa.int64(), "n_repeat_words": pa.int64(),
              "n_failed_lines": pa.int64(), "base_failed": pa.bool_(), "kept": pa.bool_(),
              "cleaned": pa.string()}

    def run(rows: dict[str, list]) -> dict[str, list]:
        cleaned = [clean_text(t, frozenset(b or ())) for t, b in zip(rows["text"], rows["boilerplate"], strict=True)]
        return {"doc_id": rows["doc_id"],
                **{k: [c[k] for c in cleaned] for k in fields if k != "doc_id"}}

    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    shared = shared_lines(texts.select("text_key", "text"), min_texts)
    return map_rows(texts.join(shared, "text_key", "left").select("doc_id", "text", "boilerplate"), run, fields)


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return clean_documents(read_table(spark, folder, "documents")).drop("cleaned")
