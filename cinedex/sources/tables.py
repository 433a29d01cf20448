"""Read the catalog, legacy, edit-log and search-log tables with declared schemas.

Every table is a Parquet folder or file named after the table under a base
path.  Declared schemas keep type inference out of the scan and let Spark
prune columns and push filters into it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cinedex import schemas


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, schema=None) -> DataFrame:
    """Read one table; with a schema, only its columns and types."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict,
                    predicates: list[str] | None = None, fetch_size: int = 10_000) -> DataFrame:
    """A catalog table over JDBC, one task per predicate (for example one per
    range of ``modified``), each streaming with ``fetch_size`` rows per fetch."""
    props = {**properties, "fetchsize": str(fetch_size)}
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    return spark.read.jdbc(url, table, properties=props)


@dataclass(frozen=True)
class Catalog:
    """The five catalog tables."""

    film_work: DataFrame
    genre: DataFrame
    person: DataFrame
    genre_film_work: DataFrame
    person_film_work: DataFrame

    TABLES = ("film_work", "genre", "person", "genre_film_work", "person_film_work")

    @classmethod
    def read(cls, spark: SparkSession, base: str) -> "Catalog":
        return cls(**{name: read_table(spark, base, name, schemas.CATALOG[name])
                      for name in cls.TABLES})

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self):
        return [(name, self.table(name)) for name in self.TABLES]

    def replace(self, **tables: DataFrame) -> "Catalog":
        current = {name: self.table(name) for name in self.TABLES}
        current.update(tables)
        return Catalog(**current)

    def write(self, folder: str, mode: str = "errorifexists") -> None:
        for name, df in self.items():
            df.write.mode(mode).parquet(table_path(folder, name))


def read_edits(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "catalog_edits", schemas.CATALOG_EDITS)


def read_search_queries(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "search_queries", schemas.SEARCH_QUERIES)
