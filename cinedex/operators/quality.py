"""Data-quality rules of the catalog, run as whole-table jobs.

The catalog declares its rules in its model: unique ids and link keys,
required columns, text length limits, a rating range, choice lists for film
type, gender and credit role, and foreign keys from the link tables.  The
relational store enforces some of them on insert only, so these reports
find the rows that break them.  Each report is one aggregation or one
existence join per table; nothing is collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinedex.plans.joins import split_hot_join
from cinedex.sources.tables import Catalog

# Choice lists of the catalog model, compared exactly.
FILM_TYPES = ("movie", "tv_show")
GENDERS = ("male", "female")
ROLES = ("actor", "director", "writer")

RATING_MIN, RATING_MAX = 0.0, 100.0

# Required columns per table.
NOT_NULL = {
    "film_work": ["id", "title", "type", "created", "modified"],
    "genre": ["id", "name", "created", "modified"],
    "person": ["id", "full_name", "created", "modified"],
    "genre_film_work": ["id", "film_work_id", "genre_id", "created"],
    "person_film_work": ["id", "film_work_id", "person_id", "created"],
}

# Length limits in characters per (table, column).
MAX_LENGTH = [
    ("film_work", "title", 255),
    ("film_work", "type", 100),
    ("film_work", "certificate", 512),
    ("film_work", "file_path", 100),
    ("genre", "name", 255),
    ("person", "full_name", 255),
]


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def rating_out_of_range(col="rating"):
    return F.col(col).isNotNull() & ((F.col(col) < RATING_MIN) | (F.col(col) > RATING_MAX))


def bad_type(col="type"):
    return F.col(col).isNull() | ~F.col(col).isin(*FILM_TYPES)


def bad_gender(col="gender"):
    return F.col(col).isNotNull() & ~F.col(col).isin(*GENDERS)


def bad_role(col="role"):
    return F.col(col).isNotNull() & ~F.col(col).isin(*ROLES)


def existing_ids(df: DataFrame, alias: str) -> DataFrame:
    """Distinct ids of a table with a presence flag, for existence joins."""
    return df.select(F.col("id").alias(alias)).distinct()


# --- keys -----------------------------------------------------------------

def _duplicate_keys(df: DataFrame, table: str, key_name: str, cols: list[str]) -> DataFrame:
    return (df.groupBy(*cols).count().where(F.col("count") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(key_name).alias("key_name"),
                    F.concat_ws("|", *[F.col(c) for c in cols]).alias("key_value"),
                    F.col("count").alias("row_count")))


def uniqueness_report(catalog: Catalog) -> DataFrame:
    """Key values held by more than one row; NULL roles never collide."""
    frames = [_duplicate_keys(df, name, "id", ["id"]) for name, df in catalog.items()]
    frames.append(_duplicate_keys(catalog.genre_film_work, "genre_film_work", "film_genre",
                                  ["film_work_id", "genre_id"]))
    frames.append(_duplicate_keys(catalog.person_film_work.where(F.col("role").isNotNull()),
                                  "person_film_work", "film_person_role",
                                  ["film_work_id", "person_id", "role"]))
    return union_all(frames)


UNIQUENESS_REPORT_SQL = """
SELECT 'film_work' AS table_name, 'id' AS key_name, id AS key_value, count(*) AS row_count FROM film_work GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'genre', 'id', id, count(*) FROM genre GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'person', 'id', id, count(*) FROM person GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'genre_film_work', 'id', id, count(*) FROM genre_film_work GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'person_film_work', 'id', id, count(*) FROM person_film_work GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'genre_film_work', 'film_genre', concat_ws('|', film_work_id, genre_id), count(*)
    FROM genre_film_work GROUP BY film_work_id, genre_id HAVING count(*) > 1
UNION ALL SELECT 'person_film_work', 'film_person_role', concat_ws('|', film_work_id, person_id, role), count(*)
    FROM person_film_work WHERE role IS NOT NULL GROUP BY film_work_id, person_id, role HAVING count(*) > 1
"""


# --- required columns and lengths -------------------------------------------

def not_null_length_report(catalog: Catalog) -> DataFrame:
    """One row per check with its number of violations, zeros included.

    Each table is scanned once: all of its checks are sums of one aggregation,
    unpivoted afterwards.
    """
    frames = []
    for name, df in catalog.items():
        checks = [(c, "not_null", F.col(c).isNull()) for c in NOT_NULL[name]]
        checks += [(c, "max_length", F.length(F.col(c)) > n)
                   for t, c, n in MAX_LENGTH if t == name]
        counts = df.agg(*[F.count_if(cond).alias(f"v{i}") for i, (_, _, cond) in enumerate(checks)])
        stacked = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"),
                     F.col(f"v{i}").alias("violations"))
            for i, (c, rule, _) in enumerate(checks)]))
        frames.append(counts.select(stacked.alias("s")).select(
            F.lit(name).alias("table_name"), "s.column_name", "s.rule", "s.violations"))
    return union_all(frames)


def _not_null_length_sql() -> str:
    parts = []
    for name, cols in NOT_NULL.items():
        for c in cols:
            parts.append(f"SELECT '{name}' AS table_name, '{c}' AS column_name, 'not_null' AS rule, "
                         f"count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {name}")
    for t, c, n in MAX_LENGTH:
        parts.append(f"SELECT '{t}', '{c}', 'max_length', count(*) FILTER (WHERE length({c}) > {n}) FROM {t}")
    return "\nUNION ALL ".join(parts)


NOT_NULL_LENGTH_REPORT_SQL = _not_null_length_sql()


# --- values -------------------------------------------------------------------

def rating_range_report(film_work: DataFrame) -> DataFrame:
    """Films whose non-NULL rating lies outside 0 to 100."""
    return film_work.where(rating_out_of_range()).select("id", "rating")


RATING_RANGE_REPORT_SQL = """
SELECT id, rating FROM film_work WHERE rating IS NOT NULL AND (rating < 0 OR rating > 100)
"""


def enumeration_report(catalog: Catalog) -> DataFrame:
    """Values outside the choice lists, with the number of rows holding each."""
    checks = [("film_work", catalog.film_work, "type", bad_type()),
              ("person", catalog.person, "gender", bad_gender()),
              ("person_film_work", catalog.person_film_work, "role", bad_role())]
    return union_all([
        df.where(cond).groupBy(F.col(col).alias("value")).count().select(
            F.lit(name).alias("table_name"), F.lit(col).alias("column_name"), "value",
            F.col("count").alias("row_count"))
        for name, df, col, cond in checks])


ENUMERATION_REPORT_SQL = """
SELECT 'film_work' AS table_name, 'type' AS column_name, type AS value, count(*) AS row_count
FROM film_work WHERE type IS NULL OR type NOT IN ('movie', 'tv_show') GROUP BY type
UNION ALL
SELECT 'person', 'gender', gender, count(*) FROM person
WHERE gender IS NOT NULL AND gender NOT IN ('male', 'female') GROUP BY gender
UNION ALL
SELECT 'person_film_work', 'role', role, count(*) FROM person_film_work
WHERE role IS NOT NULL AND role NOT IN ('actor', 'director', 'writer') GROUP BY role
"""


# --- referential integrity -------------------------------------------------------

def link_existence(catalog: Catalog) -> tuple[DataFrame, DataFrame]:
    """Both link tables with flags telling whether each referenced row exists.

    Film ids are joined by shuffle; the person join is split on hot people and
    the genre join on hot genres, the two skewed references.
    """
    films = existing_ids(catalog.film_work, "_film")
    genres = existing_ids(catalog.genre, "_genre")
    people = existing_ids(catalog.person, "_person")
    gfw = catalog.genre_film_work.select("id", "film_work_id", "genre_id")
    gfw = gfw.join(films, gfw.film_work_id == films._film, "left")
    gfw = split_hot_join(gfw, genres, "genre_id", "_genre", "left")
    gfw = gfw.select("id", "film_work_id", "genre_id",
                     F.col("_film").isNotNull().alias("film_ok"),
                     F.col("_genre").isNotNull().alias("genre_ok"))
    pfw = catalog.person_film_work.select("id", "film_work_id", "person_id", "role")
    pfw = pfw.join(films, pfw.film_work_id == films._film, "left")
    pfw = split_hot_join(pfw, people, "person_id", "_person", "left")
    pfw = pfw.select("id", "film_work_id", "person_id", "role",
                     F.col("_film").isNotNull().alias("film_ok"),
                     F.col("_person").isNotNull().alias("person_ok"))
    return gfw, pfw


def _missing(*pairs):
    return F.array_compact(F.array(*[F.when(~F.col(flag), F.lit(name)) for name, flag in pairs]))


def orphan_links_report(catalog: Catalog) -> DataFrame:
    """Link rows whose film, genre or person does not exist."""
    gfw, pfw = link_existence(catalog)
    g = gfw.where(~F.col("film_ok") | ~F.col("genre_ok")).select(
        F.lit("genre_film_work").alias("table_name"), F.col("id").alias("link_id"),
        _missing(("film", "film_ok"), ("genre", "genre_ok")).alias("missing"))
    p = pfw.where(~F.col("film_ok") | ~F.col("person_ok")).select(
        F.lit("person_film_work").alias("table_name"), F.col("id").alias("link_id"),
        _missing(("film", "film_ok"), ("person", "person_ok")).alias("missing"))
    return g.unionByName(p)


ORPHAN_LINKS_REPORT_SQL = """
WITH g AS (
    SELECT l.id, l.film_work_id IN (SELECT id FROM film_work) AS film_ok,
        l.genre_id IN (SELECT id FROM genre) AS other_ok
    FROM genre_film_work l
), p AS (
    SELECT l.id, l.film_work_id IN (SELECT id FROM film_work) AS film_ok,
        l.person_id IN (SELECT id FROM person) AS other_ok
    FROM person_film_work l
)
SELECT 'genre_film_work' AS table_name, id AS link_id,
    list_filter([CASE WHEN NOT film_ok THEN 'film' END, CASE WHEN NOT other_ok THEN 'genre' END],
                lambda x: x IS NOT NULL) AS missing
FROM g WHERE NOT film_ok OR NOT other_ok
UNION ALL
SELECT 'person_film_work', id,
    list_filter([CASE WHEN NOT film_ok THEN 'film' END, CASE WHEN NOT other_ok THEN 'person' END],
                lambda x: x IS NOT NULL)
FROM p WHERE NOT film_ok OR NOT other_ok
"""


# --- summary -----------------------------------------------------------------------

def _rows_in_shared_keys(df: DataFrame, cols: list[str]) -> DataFrame:
    return (df.groupBy(*cols).count().where(F.col("count") > 1)
            .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("duplicate_pair")))


def catalog_quality_summary(catalog: Catalog) -> DataFrame:
    """The number of rows breaking each rule, one row per rule, zeros included.

    Every table's rules are counted in one aggregate, named by rule; only the
    duplicate pairs need a pass of their own.
    """
    genre_links, credits = link_existence(catalog)
    counts = [
        catalog.film_work.agg(F.count_if(rating_out_of_range()).alias("rating_range"),
                              F.count_if(F.col("rating").isNull()).alias("rating_null"),
                              F.count_if(bad_type()).alias("type_choice")),
        catalog.person.agg(F.count_if(bad_gender()).alias("gender_choice")),
        credits.agg(F.count_if(bad_role()).alias("role_choice"),
                    F.count_if(~F.col("film_ok") | ~F.col("person_ok")).alias("orphan_link")),
        genre_links.agg(F.count_if(~F.col("film_ok") | ~F.col("genre_ok")).alias("orphan_link")),
        _rows_in_shared_keys(catalog.genre_film_work, ["film_work_id", "genre_id"]),
        _rows_in_shared_keys(catalog.person_film_work.where(F.col("role").isNotNull()),
                             ["film_work_id", "person_id", "role"]),
    ]
    rules = union_all([c.unpivot([], c.columns, "rule", "violations") for c in counts])
    return rules.groupBy("rule").agg(F.sum("violations").cast("bigint").alias("violations"))


CATALOG_QUALITY_SUMMARY_SQL = """
SELECT 'rating_range' AS rule, count(*) FILTER (WHERE rating < 0 OR rating > 100) AS violations FROM film_work
UNION ALL SELECT 'rating_null', count(*) FILTER (WHERE rating IS NULL) FROM film_work
UNION ALL SELECT 'type_choice', count(*) FILTER (WHERE type IS NULL OR type NOT IN ('movie', 'tv_show')) FROM film_work
UNION ALL SELECT 'gender_choice', count(*) FILTER (WHERE gender IS NOT NULL AND gender NOT IN ('male', 'female')) FROM person
UNION ALL SELECT 'role_choice', count(*) FILTER (WHERE role IS NOT NULL AND role NOT IN ('actor', 'director', 'writer')) FROM person_film_work
UNION ALL SELECT 'orphan_link', (
    SELECT count(*) FROM genre_film_work l
    WHERE l.film_work_id NOT IN (SELECT id FROM film_work) OR l.genre_id NOT IN (SELECT id FROM genre))
  + (SELECT count(*) FROM person_film_work l
    WHERE l.film_work_id NOT IN (SELECT id FROM film_work) OR l.person_id NOT IN (SELECT id FROM person))
UNION ALL SELECT 'duplicate_pair', coalesce((
    SELECT sum(n) FROM (SELECT count(*) AS n FROM genre_film_work GROUP BY film_work_id, genre_id HAVING count(*) > 1)), 0)
  + coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM person_film_work WHERE role IS NOT NULL
    GROUP BY film_work_id, person_id, role HAVING count(*) > 1)), 0)
"""


# --- credits -------------------------------------------------------------------------

def credit_role_summary(person_film_work: DataFrame) -> DataFrame:
    """Credits, films and people per stored role value, NULL as its own row."""
    return person_film_work.groupBy("role").agg(
        F.count("*").alias("credits"),
        F.countDistinct("film_work_id").alias("films"),
        F.countDistinct("person_id").alias("people"))


CREDIT_ROLE_SUMMARY_SQL = """
SELECT role, count(*) AS credits, count(DISTINCT film_work_id) AS films, count(DISTINCT person_id) AS people
FROM person_film_work GROUP BY role
"""


def person_filmography(catalog: Catalog) -> DataFrame:
    """Per person: distinct existing films per listed role and other credits."""
    films = existing_ids(catalog.film_work, "_film")
    credits = catalog.person_film_work.select("film_work_id", "person_id", "role")
    credits = credits.join(films, credits.film_work_id == films._film, "left_semi")
    aggs = [F.countDistinct(F.when(F.col("role") == r, F.col("film_work_id"))).alias(f"{r}_films")
            for r in ROLES]
    aggs.append(F.count_if(F.col("role").isNull() | ~F.col("role").isin(*ROLES)).alias("other_credits"))
    per_person = credits.groupBy(F.col("person_id").alias("_pid")).agg(*aggs)
    out = catalog.person.select("id", "full_name").join(
        per_person, F.col("id") == F.col("_pid"), "left")
    return out.select(
        F.col("id").alias("person_id"), "full_name",
        *[F.coalesce(F.col(f"{r}_films"), F.lit(0)).cast("bigint").alias(f"{r}_films") for r in ROLES],
        F.coalesce(F.col("other_credits"), F.lit(0)).cast("bigint").alias("other_credits"))


PERSON_FILMOGRAPHY_SQL = """
WITH c AS (
    SELECT * FROM person_film_work WHERE film_work_id IN (SELECT id FROM film_work)
), agg AS (
    SELECT person_id,
        count(DISTINCT film_work_id) FILTER (WHERE role = 'actor') AS actor_films,
        count(DISTINCT film_work_id) FILTER (WHERE role = 'director') AS director_films,
        count(DISTINCT film_work_id) FILTER (WHERE role = 'writer') AS writer_films,
        count(*) FILTER (WHERE role IS NULL OR role NOT IN ('actor', 'director', 'writer')) AS other_credits
    FROM c GROUP BY person_id
)
SELECT p.id AS person_id, p.full_name,
    coalesce(a.actor_films, 0) AS actor_films, coalesce(a.director_films, 0) AS director_films,
    coalesce(a.writer_films, 0) AS writer_films, coalesce(a.other_credits, 0) AS other_credits
FROM person p LEFT JOIN agg a ON a.person_id = p.id
"""


def films_missing_links(film_lists: DataFrame) -> DataFrame:
    """Films whose document will lack a genre, actor, director or writer.

    ``film_lists`` is the per-film aggregate of ``documents.film_lists``.
    """
    def has(col):
        return F.coalesce(F.size(F.col(col)) > 0, F.lit(False))
    out = film_lists.select(
        "id", has("genre_names").alias("has_genre"), has("actor_names").alias("has_actor"),
        has("director_names").alias("has_director"), has("writer_names").alias("has_writer"))
    return out.where(~(F.col("has_genre") & F.col("has_actor") & F.col("has_director")
                       & F.col("has_writer")))


FILMS_MISSING_LINKS_SQL = """
WITH flags AS (
    SELECT f.id,
        EXISTS (SELECT 1 FROM genre_film_work l JOIN genre g ON g.id = l.genre_id WHERE l.film_work_id = f.id) AS has_genre,
        EXISTS (SELECT 1 FROM person_film_work c JOIN person p ON p.id = c.person_id
                WHERE c.film_work_id = f.id AND c.role = 'actor') AS has_actor,
        EXISTS (SELECT 1 FROM person_film_work c JOIN person p ON p.id = c.person_id
                WHERE c.film_work_id = f.id AND c.role = 'director') AS has_director,
        EXISTS (SELECT 1 FROM person_film_work c JOIN person p ON p.id = c.person_id
                WHERE c.film_work_id = f.id AND c.role = 'writer') AS has_writer
    FROM film_work f
)
SELECT * FROM flags WHERE NOT (has_genre AND has_actor AND has_director AND has_writer)
"""


# --- names ------------------------------------------------------------------------------

def namesake_people_report(person: DataFrame) -> DataFrame:
    """Exact full names held by two or more people, with their sorted ids."""
    return (person.groupBy("full_name")
            .agg(F.count("*").alias("person_count"), F.array_sort(F.collect_list("id")).alias("person_ids"))
            .where(F.col("person_count") > 1))


NAMESAKE_PEOPLE_REPORT_SQL = """
SELECT full_name, count(*) AS person_count, list_sort(list(id)) AS person_ids
FROM person GROUP BY full_name HAVING count(*) > 1
"""


def _strip(col):
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def genre_name_conflicts(genre: DataFrame) -> DataFrame:
    """Genres whose names are equal once trimmed and lower-cased."""
    return (genre.withColumn("normalized_name", F.lower(_strip(F.col("name"))))
            .groupBy("normalized_name")
            .agg(F.count("*").alias("genre_count"),
                 F.array_sort(F.collect_set("name")).alias("names"),
                 F.array_sort(F.collect_list("id")).alias("genre_ids"))
            .where(F.col("genre_count") > 1))


GENRE_NAME_CONFLICTS_SQL = r"""
SELECT lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS normalized_name, count(*) AS genre_count,
    list_sort(list(DISTINCT name)) AS names, list_sort(list(id)) AS genre_ids
FROM genre GROUP BY 1 HAVING count(*) > 1
"""


def near_namesake_people(person: DataFrame) -> DataFrame:
    """Normalized names (trimmed, inner spaces collapsed, lower-cased) spelled
    two or more ways."""
    norm = F.lower(F.regexp_replace(_strip(F.col("full_name")), r"\s+", " "))
    return (person.withColumn("normalized_name", norm)
            .groupBy("normalized_name")
            .agg(F.array_sort(F.collect_set("full_name")).alias("spellings"),
                 F.count("*").alias("person_count"))
            .where(F.size("spellings") > 1))


NEAR_NAMESAKE_PEOPLE_SQL = r"""
SELECT lower(regexp_replace(regexp_replace(full_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS normalized_name,
    list_sort(list(DISTINCT full_name)) AS spellings, count(*) AS person_count
FROM person GROUP BY 1 HAVING count(DISTINCT full_name) > 1
"""


def modified_tie_groups(film_work: DataFrame) -> DataFrame:
    """Modified times shared by two or more films."""
    return (film_work.groupBy("modified").agg(F.count("*").alias("film_count"))
            .where(F.col("film_count") > 1))


MODIFIED_TIE_GROUPS_SQL = """
SELECT modified, count(*) AS film_count FROM film_work GROUP BY modified HAVING count(*) > 1
"""


# --- profiles -----------------------------------------------------------------------------

# log2 of the HLL sketch's register count: relative standard error about
# 1.04 / sqrt(2**16) = 0.4%, so the 5% bound holds at over ten sigma; small
# sets are counted exactly in the sketch's list mode.
PROFILE_LG_K = 16


def _sketchable(df: DataFrame, c: str):
    """A column as a type the HLL sketch takes (string, integer or binary).

    The sketch skips empty strings, so every text gets one leading character:
    the mapping stays one-to-one and ``''`` is counted like any other value.
    """
    dtype = df.schema[c].dataType.typeName()
    if dtype == "timestamp":
        return F.unix_micros(F.col(c))
    if dtype in ("integer", "long"):
        return F.col(c)
    return F.concat(F.lit("v"), F.col(c).cast("string"))


def approx_catalog_profile(catalog: Catalog) -> DataFrame:
    """Rows, NULLs and approximate distinct values of every catalog column.

    One aggregation per table computes every column's figures in a single
    scan; the HLL sketches merge map-side, so no value is shuffled.
    """
    frames = []
    for name, df in catalog.items():
        cols = df.columns
        aggs = [F.count("*").alias("_rows")]
        for i, c in enumerate(cols):
            aggs += [F.count_if(F.col(c).isNull()).alias(f"n{i}"),
                     F.hll_sketch_agg(_sketchable(df, c), PROFILE_LG_K).alias(f"d{i}")]
        stacked = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"),
                     F.hll_sketch_estimate(F.col(f"d{i}")).cast("double").alias("approx_distinct"))
            for i, c in enumerate(cols)]))
        frames.append(df.agg(*aggs).select(F.col("_rows"), stacked.alias("s")).select(
            F.lit(name).alias("table_name"), "s.column_name", F.col("_rows").alias("row_count"),
            "s.null_count", "s.approx_distinct"))
    return union_all(frames)


# Share of all credits from which a person is reported (the heavy-hitter cut).
HEAVY_SHARE = 0.01
# People whose credits one task's sketch tracks; counts are off by at most 3.5 / this of all credits.
TRACKED_PEOPLE = 100_000


def approx_person_film_counts(person_film_work: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """People holding at least about ``share`` of all credits, with estimated credit counts.

    One pass over the credits: a frequent-items sketch of fixed size and the total
    are aggregated together. No more than 1 / ``share`` people can qualify.
    """
    top = F.expr(f"approx_top_k(person_id, {int(2 / share)}, {TRACKED_PEOPLE}) FILTER (WHERE person_id IS NOT NULL)")
    summary = person_film_work.agg(F.count("*").alias("total"), top.alias("top"))
    return (summary.select("total", F.explode("top").alias("person"))
            .where(F.col("person.count") >= 0.98 * share * F.col("total"))
            .select(F.col("person.item").alias("person_id"),
                    F.col("person.count").cast("double").alias("approx_credits")))


# --- edit log -------------------------------------------------------------------------------

def distinct_edits(edits: DataFrame) -> DataFrame:
    """The edit log with re-delivered copies removed (copies share edit_id)."""
    return edits.dropDuplicates(["edit_id"])


def edit_conflicts_report(edits: DataFrame) -> DataFrame:
    """Catalog rows touched by two or more distinct edits."""
    e = distinct_edits(edits).where(F.col("row_id").isNotNull())
    return (e.groupBy("entity", "row_id")
            .agg(F.count("*").alias("edit_count"),
                 F.min("edited_at").alias("first_edited_at"),
                 F.max("edited_at").alias("last_edited_at"),
                 F.max(F.col("action") == "delete").alias("has_delete"))
            .where(F.col("edit_count") > 1))


EDIT_CONFLICTS_REPORT_SQL = """
WITH e AS (SELECT DISTINCT ON (edit_id) * FROM catalog_edits)
SELECT entity, row_id, count(*) AS edit_count, min(edited_at) AS first_edited_at,
    max(edited_at) AS last_edited_at, bool_or(action = 'delete') AS has_delete
FROM e WHERE row_id IS NOT NULL GROUP BY entity, row_id HAVING count(*) > 1
"""


def deleted_films_in_index(edits: DataFrame, film_work: DataFrame) -> DataFrame:
    """Films deleted by the edit log whose documents the sync leaves behind."""
    deletes = (edits.where((F.col("entity") == "film_work") & (F.col("action") == "delete"))
               .groupBy(F.col("row_id")).agg(F.min("edited_at").alias("deleted_at")))
    return film_work.select("id", "title").join(
        deletes, F.col("id") == F.col("row_id"), "inner").select("id", "title", "deleted_at")


DELETED_FILMS_IN_INDEX_SQL = """
SELECT f.id, f.title, min(e.edited_at) AS deleted_at
FROM film_work f JOIN catalog_edits e ON e.row_id = f.id
WHERE e.entity = 'film_work' AND e.action = 'delete'
GROUP BY f.id, f.title
"""
