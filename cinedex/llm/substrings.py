"""Repeated substrings of 400 bytes, removed from every text.

Sorting every suffix of the corpus takes several times its size on disk. As in
induced sorting, a sample of the suffixes is named and compared instead, and the
sample decides the rest. Each string of 400 bytes is represented by one position
inside it, chosen by content alone; equal strings are represented alike. A
position whose bytes occur nowhere else settles all its strings at once, and so
does one whose whole surroundings occur again. Only strings at the border of a
repeated passage are left, and they are compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cinedex.llm import textunits as tu
from cinedex.llm.batches import map_rows, read_table
from cinedex.llm.meeting import PACKED, compare, hash_ranges, pack
from cinedex.session import materialize

# Shortest string that counts as repeated, in bytes.
LENGTH = 400
# Bytes that decide where the sampled positions lie.
GRAM = 64
# Neighbouring border strings that travel together.
BLOCK = 16

_PLACE = np.uint64((1 << 36) - 1)
_ODD = np.uint64(0x9E3779B97F4A7C15)

ASKED, WHOLE, BORDER = 0, 1, 2
SAMPLE = np.dtype([("gram", "u8"), ("around", "u8"), ("text", "i8"), ("size", "i4"), ("at", "i4"),
                   ("before", "i2"), ("after", "i2"), ("state", "u1")])
STRINGS = np.dtype([("text", "i8"), ("size", "i4"), ("first", "i4"), ("count", "u1"),
                    ("names", "u8", (BLOCK,))])


def text_key(data: np.ndarray) -> int:
    """One number for a text; with the size, it tells texts apart."""
    return int.from_bytes(hashlib.blake2b(data.tobytes(), digest_size=8).digest(), "little", signed=True)


def sampled(sums: np.ndarray, length: int = LENGTH, gram: int = GRAM
            ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sampled positions of a text, each with the strings it stands for.

    Every string of ``length`` bytes is represented by the position inside it
    whose next ``gram`` bytes hash lowest (the first one if several do). Returns
    the positions and the first and last start of the strings each stands for.
    """
    size = len(sums) - 1
    if size < length:
        return (np.empty(0, dtype=np.int64),) * 3
    at = np.arange(size - gram + 1)
    keys = (tu.span_hashes(sums, at, at + gram) & ~_PLACE) | at.astype(np.uint64)
    width = length - gram + 1
    rows = -(-len(keys) // width)
    grid = np.full(rows * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    grid[:len(keys)] = keys
    grid = grid.reshape(rows, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = size - length + 1
    lowest = (np.minimum(behind[:starts], ahead[width - 1:width - 1 + starts]) & _PLACE).astype(np.int64)
    first = np.concatenate(([0], np.flatnonzero(lowest[1:] != lowest[:-1]) + 1))
    return lowest[first], first, np.concatenate((first[1:] - 1, [starts - 1]))


def samples_of(text: str | None) -> np.ndarray:
    """The sampled positions of a text with the names of their bytes and surroundings."""
    data = tu.utf8(text)
    sums = tu.prefix_sums(data)
    at, first, last = sampled(sums)
    out = np.zeros(len(at), SAMPLE)
    if len(at):
        out["gram"] = tu.span_hashes(sums, at, at + GRAM)
        out["around"] = (tu.span_hashes(sums, first, last + LENGTH)
                         + (at - first).astype(np.uint64) * _ODD)
        out["text"], out["size"] = text_key(data), len(data)
        out["at"], out["before"], out["after"] = at, at - first, last - at
    return out


def settle(samples: np.ndarray) -> np.ndarray:
    """The samples whose bytes occur more than once, told what that means.

    WHOLE: the surroundings of all of them are equal, so every string there is
    repeated. BORDER: they differ, so each string has to be looked at.
    """
    if not len(samples):
        return samples
    samples = samples[np.lexsort((samples["around"], samples["gram"]))]
    new = np.ones(len(samples), dtype=bool)
    new[1:] = samples["gram"][1:] != samples["gram"][:-1]
    group = np.cumsum(new) - 1
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(samples))
    differs = samples["around"][starts] != samples["around"][ends - 1]
    differs |= np.maximum.reduceat(samples["state"], starts) == BORDER
    again = (ends - starts > 1)[group]
    samples["state"] = np.where(differs[group], BORDER, WHOLE)
    return samples[again]


def _send_samples(ranges: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            samples = np.concatenate([np.empty(0, SAMPLE), *(samples_of(t.as_py()) for t in batch.column(0))])
            known = settle(samples.copy())
            # One sample per name asks the other batches; what is known travels by its text.
            order = np.lexsort((samples["around"], samples["gram"]))
            first = np.diff(samples["gram"][order], prepend=np.uint64(0)) != 0
            asking = samples[order[first]]
            mixed = np.isin(asking["gram"], known["gram"][known["state"] == BORDER])
            asking["state"] = np.where(mixed, BORDER, ASKED)
            known["gram"] = 0
            places = np.concatenate((asking["gram"], tu.mix(known["text"].astype(np.uint64))))
            yield pack(places, np.concatenate((asking, known)), ranges)

    return send


def _stretches(text: np.ndarray, size: np.ndarray, start: np.ndarray, end: np.ndarray, border: np.ndarray,
            schema: pa.Schema) -> pa.Table:
    return pa.table({"text": text.astype(np.int64), "size": size.astype(np.int32),
                     "start": start.astype(np.int32), "end": end.astype(np.int32),
                     "at": border.astype(np.int32)}, schema=schema)


FOUND = pa.schema({"text": pa.int64(), "size": pa.int32(), "start": pa.int32(), "end": pa.int32(),
                   "at": pa.int32()})


def _answer_samples(samples: np.ndarray) -> pa.Table:
    """Repeated stretches [start, end) of texts; ``at`` is set where they are only borders."""
    told = samples[samples["gram"] == 0]
    found = np.concatenate((told, settle(samples[samples["gram"] != 0])))
    border = found["state"] == BORDER
    first = found["at"].astype(np.int64) - found["before"]
    end = found["at"].astype(np.int64) + found["after"] + LENGTH
    return _stretches(found["text"], found["size"], first, end, np.where(border, found["at"], -1), FOUND)


def _send_strings(ranges: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, records = [np.empty(0, np.uint64)], [np.empty(0, STRINGS)]
            for row in batch.to_pylist():
                data = np.frombuffer(pa.decompress(row["packed"], row["size"], "zstd"), np.uint8)
                sums = tu.prefix_sums(data)
                for border in row["borders"]:
                    # Blocks are cut relative to the sampled position, so equal strings meet.
                    at, first, last = border["at"], border["start"], border["end"] - LENGTH
                    low = at - (np.arange((at - last) // BLOCK, (at - first) // BLOCK + 1) + 1) * BLOCK + 1
                    out = np.zeros(len(low), STRINGS)
                    begin, stop = np.maximum(low, first), np.minimum(low + BLOCK - 1, last)
                    starts = np.minimum(begin[:, None] + np.arange(BLOCK), stop[:, None])
                    out["text"], out["size"], out["first"] = row["text"], row["size"], begin
                    out["count"] = stop - begin + 1
                    out["names"] = tu.span_hashes(sums, starts, starts + LENGTH)
                    records.append(out)
                    places.append(tu.span_hashes(sums, low + BLOCK - 1, low + LENGTH))
            yield pack(np.concatenate(places), np.concatenate(records), ranges)

    return send


def _answer_strings(blocks: np.ndarray) -> pa.Table:
    """Stretches covered by strings that occur more than once among the border strings."""
    own = np.arange(BLOCK) < blocks["count"][:, None]
    names = blocks["names"][own]
    starts = (blocks["first"][:, None] + np.arange(BLOCK))[own]
    of = np.repeat(np.arange(len(blocks)), blocks["count"])
    order = np.argsort(names)
    same = names[order[1:]] == names[order[:-1]]
    again = np.zeros(len(names), dtype=bool)
    again[order[1:]] |= same
    again[order[:-1]] |= same
    starts, of = starts[again], of[again]
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (of[1:] != of[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    return _stretches(blocks["text"][of[first]], blocks["size"][of[first]], starts[first],
                   starts[last] + LENGTH, np.full(len(first), -1), FOUND)


def packed_texts(docs: DataFrame) -> DataFrame:
    """doc_id, text (its key), size and the compressed bytes of every document."""
    def run(rows: dict[str, list]) -> dict[str, list]:
        data = [tu.utf8(t) for t in rows["text"]]
        return {"doc_id": rows["doc_id"], "text": list(map(text_key, data)), "size": list(map(len, data)),
                "packed": [pa.compress(d.tobytes(), "zstd", asbytes=True) for d in data]}

    return map_rows(docs.select("doc_id", "text"), run, {
        "doc_id": pa.int64(), "text": pa.int64(), "size": pa.int32(), "packed": pa.binary()})


def repeated_stretches(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Per text, the stretches that repeated strings cover: text, size, stretches."""
    ranges = hash_ranges(docs)
    sent = docs.select("text").mapInArrow(_send_samples(ranges), from_arrow_schema(PACKED))
    found = materialize(compare(sent, SAMPLE, _answer_samples, FOUND), "repeats")
    borders = found.where("at >= 0").groupBy("text", "size").agg(
        F.collect_set(F.struct("at", "start", "end")).alias("borders"))
    strings = (texts.join(borders, ["text", "size"]).select("text", "size", "packed", "borders")
               .mapInArrow(_send_strings(ranges), from_arrow_schema(PACKED)))
    ends = compare(strings, STRINGS, _answer_strings, FOUND)
    return found.where("at < 0").unionByName(ends).groupBy("text", "size").agg(
        F.collect_set(F.struct("start", "end")).alias("stretches"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every text without the bytes that a repeated string of 400 bytes covers.

    Returns one row per document: doc_id, n_bytes, spans (the removed runs, as
    start and end), kept (the remaining bytes; a run may begin inside a
    character). A string is repeated if it also starts elsewhere, in the same
    text or another; matches never cross documents. Missing texts count as empty
    and texts under 400 bytes lose nothing.
    """
    texts = packed_texts(docs)
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])

    def run(rows: dict[str, list]) -> dict[str, list]:
        out: dict[str, list] = {"doc_id": rows["doc_id"], "n_bytes": rows["size"], "spans": [], "kept": []}
        for packed, size, stretches in zip(rows["packed"], rows["size"], rows["stretches"], strict=True):
            data = pa.decompress(packed, size, "zstd", asbytes=True) if size else b""
            spans: list[list[int]] = []
            for start, end in sorted((s["start"], s["end"]) for s in stretches or ()):
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], end)
                else:
                    spans.append([start, end])
            ends = [0, *(end for _, end in spans)]
            out["kept"].append(b"".join(data[a:b] for a, b in zip(ends, [*(s for s, _ in spans), size])))
            out["spans"].append([{"start": a, "end": b} for a, b in spans])
        return out

    return map_rows(texts.join(repeated_stretches(docs, texts), ["text", "size"], "left"), run, {
        "doc_id": pa.int64(), "n_bytes": pa.int64(), "spans": pa.list_(span), "kept": pa.binary()})


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated substrings leaves of every document, counted and hashed."""
    left = remove_repeats(read_table(spark, folder, "documents"))
    return left.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
