"""Film counts and mean ratings by genre, type and release year, with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinedex.plans.joins import split_hot_join
from cinedex.sources.tables import Catalog


def catalog_statistics(catalog: Catalog) -> DataFrame:
    """One row per level and combination of values: level, genre, type, year, films, rated_films, mean_rating.

    A film counts once under each different name of its genres, and under no genre if it has none.
    Levels without genre are summed from the films alone, so there each film counts once.
    """
    rating = F.when(F.col("rating").between(0, 100), F.col("rating"))
    films = catalog.film_work.select("id", "type", F.year("creation_date").alias("year"), rating.alias("rating"))
    genres = catalog.genre.select(F.col("id").alias("_genre"), F.col("name").alias("genre"))
    names = split_hot_join(catalog.genre_film_work.select(F.col("film_work_id").alias("id"), "genre_id"), genres,
                           "genre_id", "_genre").select("id", "genre").distinct()
    # Added up as decimals, so that the mean doesn't depend on the order of the rows.
    mean = F.try_divide(F.sum(F.col("rating").cast("decimal(18,15)")).cast("double"), F.count("rating"))
    counts = [F.count("*").alias("films"), F.count("rating").alias("rated_films"), mean.alias("mean_rating")]
    chosen = [F.when(F.grouping(c) == 0, c).alias(f"_{c}") for c in ("type", "year")]

    def told(rows: DataFrame, first: list) -> DataFrame:
        level = F.concat_ws("+", *first, "_type", "_year")
        return rows.select(F.when(level == "", "all").otherwise(level).alias("level"), "genre", "type", "year",
                           "films", "rated_films", "mean_rating")

    without = films.cube("type", "year").agg(*counts, *chosen).withColumn("genre", F.lit(None).cast("string"))
    by_genre = films.join(names, "id", "left").groupingSets(
        [["genre"], ["genre", "type"], ["genre", "year"], ["genre", "type", "year"]], "genre", "type", "year").agg(
        *counts, *chosen)
    return told(without, []).unionByName(told(by_genre, [F.lit("genre")]))


CATALOG_STATISTICS_SQL = """
WITH f AS (
    SELECT id, type, CAST(year(creation_date) AS INTEGER) AS year,
        CASE WHEN rating BETWEEN 0 AND 100 THEN rating END AS rating FROM film_work),
n AS (SELECT DISTINCT film_work_id AS id, name AS genre FROM genre_film_work l JOIN genre g ON g.id = l.genre_id),
r AS (
    SELECT concat_ws('+', CASE WHEN grouping(type) = 0 THEN 'type' END, CASE WHEN grouping(year) = 0 THEN 'year' END) AS level,
        NULL AS genre, type, year, count(*) AS films, count(rating) AS rated_films, CAST(sum(CAST(rating AS DECIMAL(18, 15))) AS DOUBLE) / count(rating) AS mean_rating
    FROM f GROUP BY CUBE (type, year)
    UNION ALL
    SELECT concat_ws('+', 'genre', CASE WHEN grouping(type) = 0 THEN 'type' END, CASE WHEN grouping(year) = 0 THEN 'year' END),
        genre, type, year, count(*), count(rating), CAST(sum(CAST(rating AS DECIMAL(18, 15))) AS DOUBLE) / count(rating)
    FROM f LEFT JOIN n USING (id) GROUP BY genre, CUBE (type, year))
SELECT CASE WHEN level = '' THEN 'all' ELSE level END AS level, genre, type, year, films, rated_films, mean_rating FROM r
"""
