"""Film search documents and public API movie records.

A film's document holds its title, description and rating together with
the people credited as actor, director or writer and the names of its
genres.  The plan aggregates each link table by film on its own and then
left-joins both aggregates to the film table, instead of joining films to
credits and genres first and undoing the credits x genres blow-up with
DISTINCT.  Every aggregate is a distinct set over one link table, so the two
plans are equivalent, and this one shuffles each link row once.

Three kinds of "empty" are kept apart, as the search index stores them:

* ``actors`` and ``writers`` (person objects) are ``[]`` when nothing counts;
* ``actors_names``, ``director`` and ``writers_names`` are NULL when the film
  has no credit in that role at all, and ``[]`` when it has some but none
  points to an existing person;
* ``genre`` carries one NULL element, last, when the film has no genre link
  or a link to a missing genre, so a film without links has ``[NULL]``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinedex.functions.ids import pack_id, unpack_id
from cinedex.plans.joins import sift, split_hot_join
from cinedex.sources.tables import Catalog

# The credit roles that reach a document, compared exactly.
ROLES = ("actor", "director", "writer")
# The ids of a subset of films are sent to every task up to this many.
MAX_SENT_FILMS = 200_000


def credited_people(person_film_work: DataFrame, person: DataFrame) -> DataFrame:
    """Credits in a listed role, labelled with the credited person's name.

    Ids are packed.  ``counted`` is true when the person exists.  The join on ``person_id`` is
    split on hot people, since one prolific person may hold a large share of
    all credits.
    """
    credits = (person_film_work.where(F.col("role").isin(*ROLES))
               .select(pack_id(F.col("film_work_id")).alias("film_work_id"), pack_id(F.col("person_id")).alias("person_id"), "role"))
    people = person.select(pack_id(F.col("id")).alias("p_id"), F.col("full_name").alias("p_name"))
    joined = split_hot_join(credits, people, "person_id", "p_id", "left")
    return joined.select("film_work_id", "person_id", "role",
                         F.col("p_name").alias("person_name"),
                         F.col("p_id").isNotNull().alias("counted"))


def credit_lists(person_film_work: DataFrame, person: DataFrame) -> DataFrame:
    """Per film, by its packed id: person objects, name sets and presence flags for each role."""
    credits = credited_people(person_film_work, person)
    # Each credited person is collected once, whatever lists they end up in. Credits are moved
    # before that, as few of a film's lie in one task and lists of one take more bytes.
    films = credits.repartition("film_work_id").groupBy(F.col("film_work_id").alias("c_film")).agg(
        F.collect_set(F.struct("role", "counted", "person_id", "person_name")).alias("people"))
    return films.select("c_film", *[column for role in ROLES for column in _role_lists(role)])


def _role_lists(role: str) -> list:
    """Person objects, names and a presence flag of one role, from a film's ``people``."""
    counted = F.filter("people", lambda p: (p["role"] == role) & p["counted"])
    objects = F.transform(counted, lambda p: F.struct(unpack_id(p["person_id"]).alias("person_id"), p["person_name"].alias("person_name")))
    names = F.array_compact(F.transform(counted, lambda p: p["person_name"]))
    return [F.array_sort(objects).alias(f"{role}_objects"), F.array_sort(F.array_distinct(names)).alias(f"{role}_names"),
            F.exists("people", lambda p: p["role"] == role).alias(f"has_{role}")]


def genre_lists(genre_film_work: DataFrame, genre: DataFrame) -> DataFrame:
    """Per film, by its packed id: the sorted distinct names of its existing genres
    and whether any link points to a missing genre."""
    links = genre_film_work.select(pack_id(F.col("film_work_id")).alias("film_work_id"), "genre_id")
    genres = genre.select(F.col("id").alias("g_id"), F.col("name").alias("g_name"))
    joined = split_hot_join(links, genres, "genre_id", "g_id", "left")
    return joined.groupBy(F.col("film_work_id").alias("g_film")).agg(
        F.array_sort(F.collect_set(F.when(F.col("g_id").isNotNull(), F.col("g_name"))))
        .alias("genre_names"),
        F.max(F.col("g_id").isNull()).alias("genre_missing"))


def _links_of(catalog: Catalog, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The credits and genre links that documents of the films with ``ids`` are built from.

    Links of other films are left out first unless nearly all films are wanted. Few
    films are sent to the links as they are, more of them as bits. Then some links of
    other films stay, which reach no document.
    """
    credits, links = catalog.person_film_work, catalog.genre_film_work
    wanted = ids.count()
    ids = ids.select(F.col("id").alias("_fid"))
    if wanted <= MAX_SENT_FILMS:
        same = F.col("film_work_id") == F.col("_fid")
        return credits.join(F.broadcast(ids), same, "left_semi"), links.join(F.broadcast(ids), same, "left_semi")
    if 10 * wanted > 9 * catalog.film_work.count():
        return credits, links
    return sift(credits, "film_work_id", ids, wanted), sift(links, "film_work_id", ids, wanted)


def film_lists(catalog: Catalog, films: DataFrame | None = None, ids: DataFrame | None = None) -> DataFrame:
    """Films joined to their credit and genre aggregates.

    With ``films`` (a subset of film_work rows, such as the changed films of a
    sync batch), only those films are returned. ``ids`` may hold their ids and others,
    where a table of them is faster to read than ``films``.
    """
    film = catalog.film_work if films is None else films
    credits, links = (catalog.person_film_work, catalog.genre_film_work) if films is None else _links_of(
        catalog, films if ids is None else ids)
    return (film.withColumn("_film", pack_id(F.col("id"))).drop("id")
            .join(credit_lists(credits, catalog.person), F.col("_film") == F.col("c_film"), "left")
            .join(genre_lists(links, catalog.genre), F.col("_film") == F.col("g_film"), "left")
            .withColumn("id", unpack_id(F.col("_film"))))


def _objects(role: str):
    return F.coalesce(F.col(f"{role}_objects"),
                      F.array().cast("array<struct<person_id:string,person_name:string>>"))


def _names_or_null(role: str):
    return F.when(F.col(f"has_{role}"), F.col(f"{role}_names"))


def _names_or_empty(role: str):
    return F.coalesce(F.col(f"{role}_names"), F.array().cast("array<string>"))


def document_columns() -> list:
    """The ten document fields over the output of ``film_lists``."""
    no_genre = F.array(F.lit(None).cast("string"))
    genre = (F.when(F.col("g_film").isNull(), no_genre)
             .when(F.col("genre_missing"), F.concat(F.col("genre_names"), no_genre))
             .otherwise(F.col("genre_names")))
    return [
        _objects("actor").alias("actors"),
        _names_or_null("actor").alias("actors_names"),
        F.col("description"),
        _names_or_null("director").alias("director"),
        genre.alias("genre"),
        F.col("id"),
        F.col("rating").alias("imdb_rating"),
        F.col("title"),
        _objects("writer").alias("writers"),
        _names_or_null("writer").alias("writers_names"),
    ]


def film_documents(catalog: Catalog, films: DataFrame | None = None,
                   extra: list | None = None, ids: DataFrame | None = None) -> DataFrame:
    """One search document per film (of ``films`` when given, else all).

    ``extra`` columns of the film table (such as ``modified``) are carried
    after the ten document fields. For ``ids`` see ``film_lists``.
    """
    cols = document_columns() + [F.col(c) for c in (extra or [])]
    return film_lists(catalog, films, ids).select(*cols)


def api_movie_records(catalog: Catalog, films: DataFrame | None = None) -> DataFrame:
    """The public API's movie record of every film (of ``films`` when given).

    Name lists hold distinct names in binary order, never NULL and never a
    NULL element; ``creation_date`` is the UTC calendar date.
    """
    return film_lists(catalog, films).select(
        "id", "title", "description",
        F.to_date("creation_date").alias("creation_date"),
        "rating", "type",
        F.coalesce(F.col("genre_names"), F.array().cast("array<string>")).alias("genres"),
        _names_or_empty("actor").alias("actors"),
        _names_or_empty("director").alias("directors"),
        _names_or_empty("writer").alias("writers"))



# Reference SQL (DuckDB) for the search documents, over the five catalog
# tables registered as views under their own names.
FILM_SEARCH_DOCUMENTS_SQL = """
WITH credit AS (
    SELECT c.film_work_id, c.role, p.id AS pid, p.full_name
    FROM person_film_work c LEFT JOIN person p ON p.id = c.person_id
    WHERE c.role IN ('actor', 'director', 'writer')
), ca AS (
    SELECT film_work_id,
        list_sort(list(DISTINCT {'person_id': pid, 'person_name': full_name})
            FILTER (WHERE role = 'actor' AND pid IS NOT NULL)) AS actors,
        list_sort(list(DISTINCT full_name) FILTER (WHERE role = 'actor' AND pid IS NOT NULL)) AS actor_names,
        bool_or(role = 'actor') AS has_actor,
        list_sort(list(DISTINCT full_name) FILTER (WHERE role = 'director' AND pid IS NOT NULL)) AS director_names,
        bool_or(role = 'director') AS has_director,
        list_sort(list(DISTINCT {'person_id': pid, 'person_name': full_name})
            FILTER (WHERE role = 'writer' AND pid IS NOT NULL)) AS writers,
        list_sort(list(DISTINCT full_name) FILTER (WHERE role = 'writer' AND pid IS NOT NULL)) AS writer_names,
        bool_or(role = 'writer') AS has_writer
    FROM credit GROUP BY film_work_id
), ga AS (
    SELECT l.film_work_id,
        list_sort(list(DISTINCT g.name) FILTER (WHERE g.id IS NOT NULL)) AS names,
        bool_or(g.id IS NULL) AS missing
    FROM genre_film_work l LEFT JOIN genre g ON g.id = l.genre_id
    GROUP BY l.film_work_id
)
SELECT
    coalesce(ca.actors, []::STRUCT(person_id VARCHAR, person_name VARCHAR)[]) AS actors,
    CASE WHEN ca.has_actor THEN coalesce(ca.actor_names, []::VARCHAR[]) END AS actors_names,
    f.description,
    CASE WHEN ca.has_director THEN coalesce(ca.director_names, []::VARCHAR[]) END AS director,
    CASE WHEN ga.film_work_id IS NULL THEN [NULL::VARCHAR]
         WHEN ga.missing THEN list_append(coalesce(ga.names, []::VARCHAR[]), NULL::VARCHAR)
         ELSE ga.names END AS genre,
    f.id,
    f.rating AS imdb_rating,
    f.title,
    coalesce(ca.writers, []::STRUCT(person_id VARCHAR, person_name VARCHAR)[]) AS writers,
    CASE WHEN ca.has_writer THEN coalesce(ca.writer_names, []::VARCHAR[]) END AS writers_names
FROM film_work f
LEFT JOIN ca ON ca.film_work_id = f.id
LEFT JOIN ga ON ga.film_work_id = f.id
"""

# Reference SQL (DuckDB) for the public API movie records.
API_MOVIE_RECORDS_SQL = """
WITH credit AS (
    SELECT c.film_work_id, c.role, p.full_name
    FROM person_film_work c JOIN person p ON p.id = c.person_id
    WHERE c.role IN ('actor', 'director', 'writer')
), ca AS (
    SELECT film_work_id,
        list_sort(list(DISTINCT full_name) FILTER (WHERE role = 'actor')) AS actors,
        list_sort(list(DISTINCT full_name) FILTER (WHERE role = 'director')) AS directors,
        list_sort(list(DISTINCT full_name) FILTER (WHERE role = 'writer')) AS writers
    FROM credit GROUP BY film_work_id
), ga AS (
    SELECT l.film_work_id, list_sort(list(DISTINCT g.name)) AS genres
    FROM genre_film_work l JOIN genre g ON g.id = l.genre_id
    GROUP BY l.film_work_id
)
SELECT f.id, f.title, f.description,
    CAST(timezone('UTC', f.creation_date) AS DATE) AS creation_date,
    f.rating, f.type,
    coalesce(ga.genres, []::VARCHAR[]) AS genres,
    coalesce(ca.actors, []::VARCHAR[]) AS actors,
    coalesce(ca.directors, []::VARCHAR[]) AS directors,
    coalesce(ca.writers, []::VARCHAR[]) AS writers
FROM film_work f
LEFT JOIN ca ON ca.film_work_id = f.id
LEFT JOIN ga ON ga.film_work_id = f.id
"""
