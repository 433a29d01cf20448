"""Reading the text tables and running Python over their Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

# Rows handed to Python at once within an Arrow batch: texts can be long, and
# the arrays computed from them are several times their size.
ROWS_AT_ONCE = 500


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder, by a path that only Spark needs to reach."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def map_rows(df: DataFrame, function: Callable[[dict[str, list]], dict[str, list]],
             fields: dict[str, pa.DataType]) -> DataFrame:
    """``function`` over ``df``, from columns as lists to columns as lists.

    Each call gets up to ``ROWS_AT_ONCE`` rows and may return any number.
    """
    schema = pa.schema(list(fields.items()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                out = function(batch.slice(start, ROWS_AT_ONCE).to_pydict())
                yield pa.RecordBatch.from_pydict(out, schema=schema)

    return df.mapInArrow(run, from_arrow_schema(schema))


def filter_by_text(df: DataFrame, keep: Callable[[list[str | None]], list[bool]]) -> DataFrame:
    """The rows of ``df``, whole and in any columns, whose ``text`` is to be kept."""
    place = df.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                yield part.filter(pa.array(keep(part.column(place).to_pylist()), pa.bool_()))

    return df.mapInArrow(run, df.schema)
