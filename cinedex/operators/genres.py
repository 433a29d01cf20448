"""Merging genres that are the same but for case and surrounding white space."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinedex.functions.text import strip
from cinedex.plans.joins import broadcast_if_small
from cinedex.session import materialize

# Merged genres that are sent to every task, at most.
BROADCAST_ROWS = 500_000


@dataclass
class MergedGenres:
    genre: DataFrame            # the genres that stay, as stored
    genre_film_work: DataFrame  # the links that stay, pointing to them
    changed_films: DataFrame    # id of every film whose links changed


def merge_genres(genre: DataFrame, links: DataFrame) -> MergedGenres:
    """Keep the earliest genre of each name and point the others' links to it.

    Names are compared without surrounding white space and in lower case. Of links that then
    join the same film and genre the earliest stays; ties go to the smaller id. Links to
    unknown genres or films are treated alike.
    """
    named = genre.withColumn("_name", F.lower(strip(F.col("name"))))
    first = named.groupBy("_name").agg(F.min(F.struct(F.col("created").isNull(), "created", "id")).alias("_first"))
    moved = materialize(named.join(first, "_name").where("id != _first.id").select(
        F.col("id").alias("_old"), F.col("_first.id").alias("_new")).distinct(), "merged-genres")
    small = broadcast_if_small(moved, BROADCAST_ROWS)
    same = Window.partitionBy("film_work_id", "genre_id").orderBy(F.asc_nulls_last("created"), "id")
    pointed = materialize(
        links.join(small, F.col("genre_id") == F.col("_old"), "left")
        .withColumn("genre_id", F.coalesce("_new", "genre_id"))
        .withColumn("_place", F.row_number().over(same))
        .select(*links.columns, (F.col("_new").isNotNull() | (F.col("_place") > 1)).alias("_changed"),
                (F.col("_place") == 1).alias("_kept")), "repointed-links")
    return MergedGenres(
        genre.join(small, F.col("id") == F.col("_old"), "left_anti"),
        pointed.where("_kept").select(*links.columns),
        pointed.where("_changed").select(F.col("film_work_id").alias("id")).distinct())


# Reference SQL (DuckDB) of the links after the merge.
MERGE_DUPLICATE_GENRES_SQL = r"""
WITH g AS (
    SELECT id, first_value(id) OVER (
        PARTITION BY lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) ORDER BY created, id) AS keep FROM genre),
l AS (
    SELECT l.id, film_work_id, coalesce(keep, genre_id) AS genre_id, created
    FROM genre_film_work l LEFT JOIN g ON g.id = l.genre_id)
SELECT id, film_work_id, genre_id, created FROM l
QUALIFY row_number() OVER (PARTITION BY film_work_id, genre_id ORDER BY created, id) = 1
"""
