"""A document store on plain Parquet with whole-document upserts by id.

Parquet has no MERGE, and a job must never overwrite the files it is
reading.  The store therefore appends each batch under its own ``batch``
partition, with a write sequence number.  Reading takes the latest version
of every id (largest sequence), so an upsert replaces whole documents,
leaves other ids alone, and may be replayed.  A delete is one more version
that marks its id as deleted.  ``compact`` rewrites the latest versions to a new folder.

The sync cursor is kept beside it as an append-only log of
``(seq, round, cursor_modified, cursor_id)`` rows; the latest row, by write
and then by round, is the cursor.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampType
from pyspark.errors import AnalysisException

from cinedex.functions.ids import BITMAP_SIZE, has_bit
from cinedex.schemas import DOCUMENT

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
SEQ, BATCH, DELETED = "_seq", "batch", "_deleted"


def _now_micros() -> int:
    return time.time_ns() // 1000


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet folder exists (a missing path fails the read)."""
    try:
        spark.read.schema(StructType([StructField("_probe", StringType())])).parquet(path)
        return True
    except AnalysisException:
        return False


class DocumentStore:
    """Documents keyed by ``key`` in ``path``, upserted batch by batch."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType = DOCUMENT,
                 key: str = "id"):
        self.spark, self.path, self.schema, self.key = spark, path.rstrip("/"), schema, key
        self.stored_schema = StructType(list(schema.fields) + [
            StructField(DELETED, BooleanType(), True), StructField(SEQ, LongType(), True),
            StructField(BATCH, StringType(), True)])

    @property
    def data_path(self) -> str:
        return f"{self.path}/documents"

    def exists(self) -> bool:
        return path_exists(self.spark, self.data_path)

    def create(self) -> None:
        """Create an empty store with the document schema, if missing."""
        if self.exists():
            return
        empty = self.spark.createDataFrame([], self.stored_schema)
        empty.write.mode("errorifexists").partitionBy(BATCH).parquet(self.data_path)

    def upsert(self, docs: DataFrame, batch: str) -> str:
        """Append ``docs`` as a batch of its own and return the batch's label.

        The label is ``batch`` with a fresh suffix, so no write ever touches
        another one's documents. A replayed batch adds the same documents
        again, and reading takes one version of each.
        """
        return self._append(docs, batch, deleted=False)

    def delete(self, keys: DataFrame, batch: str = "deleted") -> str:
        """Delete the documents of ``keys``; a later upsert can store them again."""
        blank = [F.col(f.name) if f.name == self.key else F.lit(None).alias(f.name) for f in self.schema.fields]
        return self._append(keys.select(*blank), batch, deleted=True)

    def _append(self, rows: DataFrame, batch: str, deleted: bool) -> str:
        if not self.exists():
            raise FileNotFoundError(f"document store {self.path} does not exist")
        label = f"{batch}-{uuid.uuid4().hex}"
        rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields], F.lit(deleted).alias(DELETED),
                           F.lit(_now_micros()).alias(SEQ), F.lit(label).alias(BATCH))
        rows.write.mode("append").partitionBy(BATCH).parquet(self.data_path)
        return label

    def versions(self) -> DataFrame:
        """Every stored version of every document, deletes included."""
        return self.spark.read.schema(self.stored_schema).parquet(self.data_path)

    def batch(self, batch: str) -> DataFrame:
        """The documents written by one batch."""
        return self.versions().where(F.col(BATCH) == batch).select(*self.schema.fieldNames())

    def read(self) -> DataFrame:
        """The latest version of every document that is not deleted.

        Only keys are shuffled to find it, with the file and row where each version lies.
        One bit per row then tells the documents, read where they are, which of them count.
        """
        versions = self.versions()
        placed = versions.withColumns({"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")})
        latest = placed.groupBy(self.key).agg(F.max(F.struct(SEQ, BATCH, "_file", "_row", DELETED)).alias("_last")).select("_last.*")
        part, place = F.floor(F.col("_row") / BITMAP_SIZE).alias("_part"), F.col("_row") % BITMAP_SIZE
        kept = latest.where(~F.coalesce(DELETED, F.lit(False))).groupBy("_file", part).agg(
            F.bitmap_construct_agg(place).alias("_kept"))
        return (placed.withColumn("_part", part).join(F.broadcast(kept), ["_file", "_part"])
                .where(has_bit(F.col("_kept"), place)).select(*self.schema.fieldNames()))

    def compact(self, target: str) -> "DocumentStore":
        """Write the latest versions to a new store folder as one batch."""
        out = DocumentStore(self.spark, target, self.schema, self.key)
        out.create()
        out.upsert(self.read(), "compacted")
        return out


CURSOR_SCHEMA = StructType([
    StructField("seq", LongType(), False),
    StructField("round", LongType(), False),
    StructField("cursor_modified", TimestampType(), True),
    StructField("cursor_id", StringType(), True),
])


def utc_time(micros: int | None) -> dt.datetime | None:
    """A time from its microseconds since 1970. Unlike a collected timestamp, it doesn't pass
    through local time, where the hour after a clock change comes twice."""
    return None if micros is None else EPOCH + dt.timedelta(microseconds=micros)


class CursorLog:
    """An append-only log of sync cursors; the latest entry is the cursor."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def save(self, modified, film_id) -> None:
        row = [(_now_micros(), 0, modified, film_id)]
        self.spark.createDataFrame(row, CURSOR_SCHEMA).write.mode("append").parquet(self.path)

    def save_many(self, cursors: DataFrame) -> None:
        """Append several cursors at once; ``round`` orders them."""
        cursors.withColumn("seq", F.lit(_now_micros())).select(*[F.col(f.name).cast(f.dataType) for f in CURSOR_SCHEMA.fields]) \
            .write.mode("append").parquet(self.path)

    def entries(self) -> DataFrame:
        return self.spark.read.schema(CURSOR_SCHEMA).parquet(self.path)

    def latest(self):
        """``(modified, id)`` of the latest entry, or None when nothing is saved."""
        if not path_exists(self.spark, self.path):
            return None
        rows = self.entries().orderBy(F.col("seq").desc(), F.col("round").desc()).limit(1).select(
            F.unix_micros("cursor_modified"), "cursor_id").collect()
        return (utc_time(rows[0][0]), rows[0][1]) if rows else None
