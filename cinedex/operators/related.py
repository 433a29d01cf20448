"""Related films: for each film those that share the most people with it.

Pairing all films of a person costs the square of their number, and one person may hold
a tenth of all credits. Films are therefore paired only through people with few films.
What busy people add is found without pairing: of the films that share exactly a given
set of busy people with a film, only the first few by id can be among its best, so each
set of busy people that some film has keeps a short list of films, and every film looks up
the lists of its own sets. Meanwhile films and people go by numbers, in the order of their
ids, since a pair of ids takes many times the space of a pair of numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinedex.plans.joins import broadcast_if_small
from cinedex.plans.ranking import with_position
from cinedex.session import materialize
from cinedex.sources.tables import Catalog

# From so many films on, a person's films are not paired with each other.
BUSY_FROM = 500
# Busy people a film may have: it looks up one list for each subset of them.
MOST_BUSY = 8
# Rows that are sent to every task, at most.
BROADCAST_ROWS = 500_000

_SETS = "array<array<bigint>>"


def _subsets(people: Column) -> Column:
    """Every subset of an array but the empty one, members in order."""
    none = F.array(F.array().cast("array<bigint>")).cast(_SETS)
    every = F.aggregate(people, none, lambda sets, person: F.concat(
        sets, F.transform(sets, lambda s: F.array_append(s, person))).cast(_SETS))
    return F.filter(every, lambda s: F.size(s) > 0)


def film_people(catalog: Catalog) -> DataFrame:
    """Each film with each of its people once; only films and people that exist."""
    links = catalog.person_film_work.select(F.col("film_work_id").alias("film"), F.col("person_id").alias("person"))
    return (links.distinct().join(catalog.film_work.select(F.col("id").alias("film")), "film", "left_semi")
            .join(catalog.person.select(F.col("id").alias("person")), "person", "left_semi"))


def _numbers(people: DataFrame, column: str) -> DataFrame:
    """The ids in a column with their places in order: id, number."""
    ids = people.select(F.col(column).alias("id")).distinct()
    return materialize(with_position(ids, [F.col("id")], "number"), f"{column}-numbers")


def busy_people(people: DataFrame, busy_from: int = BUSY_FROM) -> DataFrame:
    """Films with their busy people: film, person.

    People count as busy from ``busy_from`` films on, or from as many more as it takes to leave
    no film with over ``MOST_BUSY`` of them.
    """
    counts = people.groupBy("person").agg(F.count("*").alias("n")).where(F.col("n") >= busy_from)
    busy = materialize(people.join(broadcast_if_small(counts, BROADCAST_ROWS), "person"), "busy-people")
    most = F.sort_array(F.collect_list("n"), asc=False)
    beyond = busy.groupBy("film").agg(F.get(most, F.lit(MOST_BUSY)).alias("n")).agg(F.max("n")).first()[0]
    return busy.where(F.col("n") > (beyond or 0)).select("film", "person")


def related_films(catalog: Catalog, k: int = 10, busy_from: int = BUSY_FROM) -> DataFrame:
    """film_id, rank, related_id and shared_people of the ``k`` films most related to each film.

    Ties go to the smaller id. The result doesn't depend on ``busy_from``.
    """
    named = materialize(film_people(catalog), "film-people")
    films = _numbers(named, "film")
    people = materialize(
        named.join(films.select(F.col("id").alias("film"), F.col("number").alias("_film")), "film")
        .join(_numbers(named, "person").select(F.col("id").alias("person"), F.col("number").alias("_person")), "person")
        .select(F.col("_film").alias("film"), F.col("_person").alias("person")), "numbered-people")
    busy = busy_people(people, busy_from)
    sets = materialize(busy.groupBy("film").agg(F.sort_array(F.collect_list("person")).alias("busy")), "busy-sets")
    names = busy.select("person").distinct()
    others = people.join(broadcast_if_small(names, BROADCAST_ROWS), "person", "left_anti").join(sets, "film", "left")

    def side(name: str) -> DataFrame:
        return others.select("person", F.col("film").alias(name), F.col("busy").alias(f"busy_{name}"))

    both = F.coalesce(F.size(F.array_intersect("busy_a", "busy_b")), F.lit(0))
    paired = side("a").join(side("b"), "person").where("a < b").select("a", "b", both.alias("busy")).groupBy(
        "a", "b").agg((F.count("*") + F.max("busy")).alias("shared"))
    turned = F.array(F.struct(F.col("a").alias("film"), F.col("b").alias("related")),
                     F.struct(F.col("b").alias("film"), F.col("a").alias("related")))
    paired = paired.select(F.explode(turned).alias("p"), "shared").select("p.*", "shared")

    lists = sets.select("film", "busy", F.explode(_subsets(F.col("busy"))).alias("set"))
    first = Window.partitionBy("set").orderBy("film")
    # One more than k, as the film itself may be in the list.
    short = lists.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1).select(
        "set", F.col("film").alias("related"), F.col("busy").alias("busy_b"))
    listed = (lists.withColumnRenamed("busy", "busy_a").join(broadcast_if_small(short, BROADCAST_ROWS), "set")
              .where("film != related").select("film", "related", both.cast("long").alias("shared")).distinct())

    # A pair found both ways comes twice, the second time without the people who aren't busy.
    best = Window.partitionBy("film").orderBy(F.desc("shared"), "related")
    twice = paired.unionByName(listed).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= 2 * k)
    once = twice.groupBy("film", "related").agg(F.max("shared").alias("shared"))
    ranked = once.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return (ranked.join(films.select(F.col("number").alias("related"), F.col("id").alias("related_id")), "related")
            .join(films.select(F.col("number").alias("film"), F.col("id").alias("film_id")), "film")
            .select("film_id", "rank", "related_id", F.col("shared").alias("shared_people")))


# Reference SQL (DuckDB): all pairs of films with a common person.
RELATED_FILMS_SQL = """
WITH people AS (
    SELECT DISTINCT film_work_id AS film, person_id AS person FROM person_film_work
    WHERE film_work_id IN (SELECT id FROM film_work) AND person_id IN (SELECT id FROM person)),
pairs AS (
    SELECT a.film AS film_id, b.film AS related_id, count(*) AS shared_people
    FROM people a JOIN people b ON a.person = b.person AND a.film != b.film GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY film_id ORDER BY shared_people DESC, related_id) AS rank FROM pairs)
SELECT film_id, CAST(rank AS INTEGER) AS rank, related_id, shared_people FROM ranked WHERE rank <= 10
"""
