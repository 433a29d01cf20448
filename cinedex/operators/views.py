"""Admin lists and the public API: sorting, paging, filtering and lookups.

The admin site lists films, genres and people 100 to a page, sortable by
any displayed column with id descending as default and tie-break; the
public API lists films 50 to a page in id order and looks films up by id.
Positions over a whole table come from ``plans.ranking``; a single API page
is a bounded top-k read from whichever end of the table is nearer.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinedex.operators.documents import api_movie_records, document_columns, film_lists
from cinedex.plans.joins import split_hot_join
from cinedex.plans.ranking import sort_order, top_k, with_page, with_position
from cinedex.sources.tables import Catalog

ADMIN_PAGE_SIZE = 100
API_PAGE_SIZE = 50

ADMIN_SORTABLE = {
    "film_work": ("title", "type", "creation_date", "rating"),
    "genre": ("name", "description"),
    "person": ("full_name",),
}
ADMIN_COLUMNS = {
    "film_work": ["id", "title", "type", "creation_date", "rating"],
    "genre": ["id", "name", "description"],
    "person": ["id", "full_name"],
}

# Published response schema: an id is a UUID, 8-4-4-4-12 hex digits.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def admin_list(table: DataFrame, entity: str, sort: str | None = None,
               direction: str = "asc") -> DataFrame:
    """An admin list: displayed columns with page and position, 100 per page."""
    if sort is not None and sort not in ADMIN_SORTABLE[entity]:
        raise ValueError(f"{entity} cannot be sorted by {sort!r}")
    by_id = [F.col("id").desc()]
    order = sort_order(sort, direction, by_id, by_id)
    return with_page(table.select(*ADMIN_COLUMNS[entity]), order, ADMIN_PAGE_SIZE)


def films_by_type(film_work: DataFrame, film_type: str) -> DataFrame:
    """Films whose type equals ``film_type`` exactly."""
    return film_work.where(F.col("type") == F.lit(film_type)).select("id", "title", "type")


def film_child_rows(catalog: Catalog) -> DataFrame:
    """Genre links and credits of existing films to existing genres and people,
    labelled with the genre name or the person's full name."""
    films = catalog.film_work.select(F.col("id").alias("_film")).distinct()
    links = catalog.genre_film_work.join(
        films, F.col("film_work_id") == F.col("_film"), "left_semi")
    genres = catalog.genre.select(F.col("id").alias("_gid"), F.col("name").alias("label"))
    genre_rows = split_hot_join(links, genres, "genre_id", "_gid", "inner").select(
        F.col("film_work_id").alias("film_id"), F.lit("genre").alias("kind"),
        F.col("id").alias("link_id"), F.col("genre_id").alias("target_id"), "label",
        F.lit(None).cast("string").alias("role"))
    credits = catalog.person_film_work.join(
        films, F.col("film_work_id") == F.col("_film"), "left_semi")
    people = catalog.person.select(F.col("id").alias("_pid"), F.col("full_name").alias("label"))
    credit_rows = split_hot_join(credits, people, "person_id", "_pid", "inner").select(
        F.col("film_work_id").alias("film_id"), F.lit("credit").alias("kind"),
        F.col("id").alias("link_id"), F.col("person_id").alias("target_id"), "label", "role")
    return genre_rows.unionByName(credit_rows)


FILM_CHILD_ROWS_SQL = """
SELECT l.film_work_id AS film_id, 'genre' AS kind, l.id AS link_id, l.genre_id AS target_id,
    g.name AS label, NULL::VARCHAR AS role
FROM genre_film_work l JOIN genre g ON g.id = l.genre_id
WHERE l.film_work_id IN (SELECT id FROM film_work)
UNION ALL
SELECT c.film_work_id, 'credit', c.id, c.person_id, p.full_name, c.role
FROM person_film_work c JOIN person p ON p.id = c.person_id
WHERE c.film_work_id IN (SELECT id FROM film_work)
"""


# --- public API -----------------------------------------------------------------

# Characters of an id that part the films into ranges: 4,096 of them for UUIDs.
ID_PREFIX = 3


def page_count(count: int, page_size: int = API_PAGE_SIZE) -> int:
    return math.ceil(count / page_size)


def resolve_page(page, total_pages: int) -> int:
    """Page 1 when absent, ``last`` for the last page, else a number in range."""
    if page is None:
        return 1
    if isinstance(page, str):
        if page == "last":
            return max(total_pages, 1)
        if not page.isdigit():
            raise ValueError(f"page must be a number or 'last', not {page!r}")
        page = int(page)
    if page < 1 or (page > total_pages and not (page == 1 and total_pages == 0)):
        raise ValueError(f"page {page} is outside 1..{total_pages}")
    return page


def api_movie_page(catalog: Catalog, page=None, page_size: int = API_PAGE_SIZE) -> DataFrame:
    """One page of the public movie list in id order, with paging metadata.

    Films are counted by the first characters of their id. The counts give the
    number of pages and tell which id ranges the page lies in; only those are
    sorted, and only the page's films' links are aggregated into records.
    """
    prefix = F.coalesce(F.substring("id", 1, ID_PREFIX), F.lit(""))
    ranges = sorted((r[0].encode(), r[0], r[1]) for r in
                    catalog.film_work.groupBy(prefix).count().collect())
    count = sum(n for _, _, n in ranges)
    total = page_count(count, page_size)
    number = resolve_page(page, total)
    offset = (number - 1) * page_size
    held, skipped, seen = [], 0, 0
    for _, name, n in ranges:
        if seen + n <= offset:
            skipped += n
        elif seen < offset + page_size:
            held.append(name)
        seen += n
    chosen = (catalog.film_work.where(prefix.isin(held)).select("id").orderBy("id")
              .offset(offset - skipped).limit(page_size))
    films = catalog.film_work.join(chosen, "id", "left_semi")
    records = api_movie_records(catalog, films)
    return records.select(
        F.lit(count).cast("bigint").alias("count"), F.lit(total).cast("bigint").alias("total_pages"),
        F.lit(number).cast("bigint").alias("page"),
        (F.lit(number - 1) if number > 1 else F.lit(None)).cast("bigint").alias("prev"),
        (F.lit(number + 1) if number < total else F.lit(None)).cast("bigint").alias("next"),
        F.row_number().over(Window.orderBy("id")).cast("int").alias("position"),
        *records.columns)


def api_page_metadata(film_work: DataFrame, page_size: int = API_PAGE_SIZE) -> DataFrame:
    """Paging metadata of every page of the public list, one row per page."""
    spark = film_work.sparkSession
    count = film_work.count()
    total = page_count(count, page_size)
    pages = spark.range(1, total + 1).withColumnRenamed("id", "page")
    return pages.select(
        F.col("page"),
        F.when(F.col("page") > 1, F.col("page") - 1).alias("prev"),
        F.when(F.col("page") < total, F.col("page") + 1).alias("next"),
        F.when(F.col("page") < total, F.lit(page_size))
        .otherwise(F.lit(count - (total - 1) * page_size)).cast("bigint").alias("results"),
        F.lit(count).cast("bigint").alias("count"),
        F.lit(total).cast("bigint").alias("total_pages"))


API_PAGE_METADATA_SQL = """
WITH c AS (SELECT count(*) AS n, CAST(ceil(count(*) / 50) AS BIGINT) AS t FROM film_work)
SELECT p.page, CASE WHEN p.page > 1 THEN p.page - 1 END AS prev,
    CASE WHEN p.page < c.t THEN p.page + 1 END AS next,
    CASE WHEN p.page < c.t THEN 50 ELSE c.n - (c.t - 1) * 50 END AS results,
    c.n AS count, c.t AS total_pages
FROM c, (SELECT unnest(range(1, (SELECT t FROM c) + 1)) AS page) p
"""


def api_movie_lookup(catalog: Catalog, film_id: str | None = None) -> DataFrame:
    """The record of the film whose id equals ``film_id`` exactly, or no rows.

    Without an id, the first film of the public list (smallest id) is looked
    up, as a client following the list would.
    """
    if film_id is None:
        films = catalog.film_work.join(
            catalog.film_work.select("id").orderBy("id").limit(1), "id", "left_semi")
    else:
        films = catalog.film_work.where(F.col("id") == F.lit(film_id))
    return api_movie_records(catalog, films)


def api_record_contract_check(records: DataFrame) -> DataFrame:
    """Records breaking the published schema: NULL rating or a non-UUID id."""
    problems = F.array_compact(F.array(
        F.when(~F.coalesce(F.col("id").rlike(UUID_PATTERN), F.lit(False)), F.lit("bad_id")),
        F.when(F.col("rating").isNull(), F.lit("rating_null"))))
    return (records.select("id", problems.alias("problems"))
            .where(F.size("problems") > 0))


API_RECORD_CONTRACT_CHECK_SQL = r"""
SELECT id, list_filter([
        CASE WHEN NOT coalesce(regexp_full_match(id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), false) THEN 'bad_id' END,
        CASE WHEN rating IS NULL THEN 'rating_null' END], lambda x: x IS NOT NULL) AS problems
FROM film_work
WHERE NOT coalesce(regexp_full_match(id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), false)
   OR rating IS NULL
"""


# --- documents in an order ------------------------------------------------------------

def documents_sorted_by_title(film_work: DataFrame) -> DataFrame:
    """Films by exact title in binary order, ties by id, with 1-based positions."""
    return with_position(film_work.select("id", "title"), [F.col("title"), F.col("id")])


DOCUMENTS_SORTED_BY_TITLE_SQL = """
SELECT id, title, row_number() OVER (ORDER BY title, id) AS position FROM film_work
"""


def documents_in_change_order(catalog: Catalog) -> DataFrame:
    """Every film's document with its position by (modified, id).

    Positions are computed on the narrow (id, modified) projection and joined
    to the documents by id.
    """
    positions = with_position(catalog.film_work.select(F.col("id").alias("_id"), "modified"),
                              [F.col("modified"), F.col("_id")]).drop("modified")
    docs = film_lists(catalog).select(*document_columns())
    return docs.join(positions, F.col("id") == F.col("_id")).drop("_id")



def _admin_list_sql(table: str, columns: list[str]) -> str:
    cols = ", ".join(columns)
    return (f"SELECT {cols}, CAST((rn - 1) // 100 + 1 AS INTEGER) AS page, "
            f"CAST((rn - 1) % 100 + 1 AS INTEGER) AS position "
            f"FROM (SELECT *, row_number() OVER (ORDER BY id DESC) AS rn FROM {table})")


# Reference SQL (DuckDB) of the admin lists in their default order.
ADMIN_FILM_LIST_SQL = _admin_list_sql("film_work", ADMIN_COLUMNS["film_work"])
ADMIN_GENRE_LIST_SQL = _admin_list_sql("genre", ADMIN_COLUMNS["genre"])
ADMIN_PERSON_LIST_SQL = _admin_list_sql("person", ADMIN_COLUMNS["person"])

FILMS_BY_TYPE_SQL = "SELECT id, title, type FROM film_work WHERE type = 'movie'"
