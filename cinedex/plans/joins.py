"""Joins that survive a hot key, and broadcasts behind a size check.

A key that holds a large share of one side (the prolific person of the
credit table, the most common genre, a popular search) would put all its
rows into one shuffle partition.  ``split_hot_join`` finds such keys with
one map-side-combined count per key and joins their rows against a
broadcast of the other side's matching rows, whose size is bounded by the
number of hot keys; the remaining keys, none of which holds more than
``hot_rows`` rows, go through the ordinary shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinedex.functions.ids import BITMAP_SIZE, has_bit

# A key is hot when it holds more rows than one task should join on its own.
HOT_KEY_ROWS = 2_000_000
# Rows are first counted in so many groups of keys.
KEY_GROUPS = 16_384
# Bits for each key that rows are sifted by; about one other key in so many passes too.
KEY_BITS = 16


def hot_keys(df: DataFrame, key: str, hot_rows: int = HOT_KEY_ROWS) -> list:
    """The keys holding at least ``hot_rows`` rows; there are at most as many
    as the table's rows divided by ``hot_rows``.

    Keys are counted one by one only in groups that hold as many rows, so that
    a table without hot keys moves a few numbers instead of all its keys."""
    rows = df.where(F.col(key).isNotNull()).select(key)
    group = F.pmod(F.xxhash64(key), F.lit(KEY_GROUPS))
    full = [r[0] for r in rows.groupBy(group.alias("_group")).count().where(F.col("count") >= hot_rows).collect()]
    if not full:
        return []
    counts = rows.where(group.isin(full)).groupBy(key).count()
    return [r[0] for r in counts.where(F.col("count") >= hot_rows).collect()]


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` with a broadcast hint when it holds at most ``max_rows`` rows;
    beyond that the join planner's shuffle join applies."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def sift(rows: DataFrame, key: str, wanted: DataFrame, count: int) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in the one column of ``wanted``.

    Every row with a wanted key stays. The ``count`` wanted keys are sent to the rows as
    bits, two bytes a key, so the rows are not shuffled.
    """
    parts = count * KEY_BITS // BITMAP_SIZE + 1

    def place(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(parts * BITMAP_SIZE))

    marks = wanted.select(place(wanted.columns[0]).alias("_place")).groupBy(
        F.floor(F.col("_place") / BITMAP_SIZE).alias("_part")).agg(
        F.bitmap_construct_agg(F.col("_place") % BITMAP_SIZE).alias("_marks"))
    return rows.join(F.broadcast(marks), (F.floor(place(key) / BITMAP_SIZE) == F.col("_part"))
                     & has_bit(F.col("_marks"), place(key) % BITMAP_SIZE), "left_semi")


def split_hot_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                   how: str = "inner", hot: list | None = None,
                   hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Join ``left`` to ``right`` on ``left_key = right_key``, splitting hot keys.

    ``left`` is the large, possibly skewed side and ``how`` is ``inner`` or
    ``left``.  ``right`` should hold few rows per key (a dimension keyed by
    its id), so the broadcast side is at most ``len(hot)`` keys' rows.
    """
    if how not in ("inner", "left"):
        raise ValueError("split_hot_join supports inner and left joins")
    if hot is None:
        hot = hot_keys(left, left_key, hot_rows)
    if not hot:
        return left.join(right, F.col(left_key) == F.col(right_key), how)
    is_hot_left: Column = F.col(left_key).isin(hot)
    is_hot_right: Column = F.col(right_key).isin(hot)
    hot_part = left.where(is_hot_left).join(
        F.broadcast(right.where(is_hot_right)), F.col(left_key) == F.col(right_key), how)
    cold_part = left.where(~is_hot_left | F.col(left_key).isNull()).join(
        right.where(~is_hot_right | F.col(right_key).isNull()),
        F.col(left_key) == F.col(right_key), how)
    return hot_part.unionByName(cold_part)
