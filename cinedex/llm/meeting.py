"""Many small records, packed by hash range on their way to the task that compares them.

A task that has to see all holders of a hash gets them in one binary row per
batch of documents instead of one row per hash; that takes a quarter of the
shuffle and lets numpy compare them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

# Text whose records meet in one range, in bytes. A task compares one range at a time.
RANGE_BYTES = 8_000_000

PACKED = pa.schema({"range": pa.int32(), "records": pa.binary()})


def hash_ranges(docs: DataFrame, range_bytes: int = RANGE_BYTES) -> int:
    """How many hash ranges the records of ``docs`` are dealt to: at least one per shuffle
    partition, and more the more text there is."""
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // range_bytes))


def pack(places: np.ndarray, records: np.ndarray, ranges: int) -> pa.RecordBatch:
    """One row per hash range with the records whose place (a 64-bit hash) is in it.

    Records go byte by byte, all first bytes first, which compresses well.
    """
    part = ((places >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    records, used = records[order], np.unique(part)
    cuts = np.append(np.searchsorted(part[order], used), len(part))
    rows = [records[a:b].view(np.uint8).reshape(-1, records.itemsize).T.tobytes()
            for a, b in zip(cuts, cuts[1:])]
    return pa.RecordBatch.from_pydict({"range": used, "records": rows}, schema=PACKED)


def unpack(table: pa.Table, kind: np.dtype) -> np.ndarray:
    """All records of one range."""
    return np.concatenate([np.empty(0, kind), *(
        np.frombuffer(row.as_py(), np.uint8).reshape(kind.itemsize, -1).T.copy().view(kind).ravel()
        for row in table["records"])])


def compare(packed: DataFrame, kind: np.dtype, function: Callable[[np.ndarray], pa.Table],
            schema: pa.Schema) -> DataFrame:
    """``function`` over the records of each range."""
    return packed.groupBy("range").applyInArrow(
        lambda table: function(unpack(table, kind)), from_arrow_schema(schema))
