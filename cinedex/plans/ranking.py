"""Positions over a whole table and paging, without a global window.

``row_number().over(Window.orderBy(...))`` moves the whole table into one
task.  ``with_position`` instead sorts with range partitioning (every task
sorts one key range), tags each row with its partition and its index inside
the partition, materializes that in the shared checkpoint folder so the
partitioning cannot change between passes, counts rows per partition and
adds each partition's offset.  The offsets table has one row per partition,
so its window and its broadcast are bounded by the partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinedex.session import materialize, shared_dir


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` with a 1-based position in ``order``; ``order`` must be total
    (end with a unique key) for positions to be deterministic."""
    shared_dir(df.sparkSession)
    tagged = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mono"))
    tagged = materialize(tagged)
    sizes = tagged.groupBy("_part").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = sizes.select("_part", (F.sum("_n").over(before) - F.col("_n")).alias("_offset"))
    index_in_part = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + index_in_part + 1)
            .drop("_part", "_mono", "_offset"))


def with_running_sums(df: DataFrame, order: list[Column], sums: dict[str, Column]) -> DataFrame:
    """``df`` with running sums (inclusive) of the given columns in ``order``.

    Inside a partition the sums are a window partitioned by the partition
    id; each partition's offset is the total of the partitions before it.
    """
    shared_dir(df.sparkSession)
    tagged = df.orderBy(*order).select(
        "*", *[v.alias(f"_v_{k}") for k, v in sums.items()],
        F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mono"))
    tagged = materialize(tagged)
    totals = tagged.groupBy("_part").agg(*[F.sum(f"_v_{k}").alias(f"_t_{k}") for k in sums])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", *[F.coalesce(F.sum(f"_t_{k}").over(before), F.lit(0))
                                       .alias(f"_o_{k}") for k in sums])
    inside = Window.partitionBy("_part").orderBy("_mono").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = tagged.join(F.broadcast(offsets), "_part")
    for k in sums:
        out = out.withColumn(k, F.col(f"_o_{k}") + F.sum(f"_v_{k}").over(inside))
    return out.drop("_part", "_mono", *[f"_v_{k}" for k in sums], *[f"_o_{k}" for k in sums])


def with_page(df: DataFrame, order: list[Column], page_size: int) -> DataFrame:
    """``df`` with ``page`` and ``position`` (within the page), both from 1."""
    ranked = with_position(df, order, "_pos")
    return (ranked
            .withColumn("page", (F.floor((F.col("_pos") - 1) / page_size) + 1).cast("int"))
            .withColumn("position", (((F.col("_pos") - 1) % page_size) + 1).cast("int"))
            .drop("_pos"))


def top_k(df: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank from 1.

    The limit is a bounded top-k (each task keeps at most ``k`` rows), so the
    window that numbers the result sees at most ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def sort_order(column: str | None, direction: str, default: list[Column],
               tie_break: list[Column]) -> list[Column]:
    """An admin-list order: ascending puts NULLs last, descending first."""
    if column is None:
        return default
    if direction not in ("asc", "desc"):
        raise ValueError(f"direction must be asc or desc, not {direction!r}")
    key = F.col(column).asc_nulls_last() if direction == "asc" else F.col(column).desc_nulls_first()
    return [key] + tie_break
