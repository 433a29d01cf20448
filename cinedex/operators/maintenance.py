"""Catalog maintenance: cascading deletes, schema evolution, stale documents.

Deleting a film, genre or person removes its link rows and nothing else.
Rows stored under the first schema version gain the columns added later
(``certificate`` backfilled with ``''``, ``file_path`` and ``gender`` NULL).
A sync that watches only ``film_work.modified`` never rebuilds documents
after a person is renamed; ``stale_documents`` finds the documents that such
renames leave out of date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinedex.operators.documents import FILM_SEARCH_DOCUMENTS_SQL, film_documents
from cinedex.operators.quality import distinct_edits, union_all
from cinedex.plans.joins import sift
from cinedex import schemas
from cinedex.session import materialize
from cinedex.sources.tables import Catalog

PARENT_ENTITIES = ("film_work", "genre", "person")
# Which link column refers to which parent table.
LINK_REFERENCES = {
    "genre_film_work": (("film_work_id", "film_work"), ("genre_id", "genre")),
    "person_film_work": (("film_work_id", "film_work"), ("person_id", "person")),
}


def deleted_ids(edits: DataFrame, catalog: Catalog) -> dict[str, DataFrame]:
    """Per parent table, the distinct existing ids the edit log deletes."""
    deletes = edits.where(F.col("action") == "delete").select("entity", F.col("row_id").alias("id"))
    out = {}
    for name in PARENT_ENTITIES:
        ids = deletes.where(F.col("entity") == name).select("id").distinct()
        out[name] = ids.join(catalog.table(name).select("id"), "id", "left_semi")
    return out


def cascade_delete(catalog: Catalog, deleted: dict[str, DataFrame]) -> Catalog:
    """The catalog without the deleted parents and the links referring to them."""
    tables = {name: catalog.table(name).join(deleted[name], "id", "left_anti")
              for name in PARENT_ENTITIES}
    for link, refs in LINK_REFERENCES.items():
        rows = catalog.table(link)
        for col, parent in refs:
            rows = rows.join(deleted[parent].withColumnRenamed("id", col), col, "left_anti")
        tables[link] = rows.select(*catalog.table(link).columns)
    return Catalog(**tables)


def cascade_report(before: Catalog, after: Catalog) -> DataFrame:
    """Rows before, deleted and after, per catalog table."""
    frames = []
    for name in Catalog.TABLES:
        frames.append(before.table(name).select(F.lit(name).alias("table_name"),
                                                F.lit(1).alias("_b"), F.lit(0).alias("_a")))
        frames.append(after.table(name).select(F.lit(name).alias("table_name"),
                                               F.lit(0).alias("_b"), F.lit(1).alias("_a")))
    counts = union_all(frames).groupBy("table_name").agg(
        F.sum("_b").cast("bigint").alias("rows_before"), F.sum("_a").cast("bigint").alias("rows_after"))
    return counts.select("table_name", "rows_before",
                         (F.col("rows_before") - F.col("rows_after")).alias("rows_deleted"), "rows_after")


CASCADE_DELETE_SQL = """
WITH d AS (SELECT DISTINCT entity, row_id AS id FROM catalog_edits WHERE action = 'delete'),
df AS (SELECT id FROM d WHERE entity = 'film_work' AND id IN (SELECT id FROM film_work)),
dg AS (SELECT id FROM d WHERE entity = 'genre' AND id IN (SELECT id FROM genre)),
dp AS (SELECT id FROM d WHERE entity = 'person' AND id IN (SELECT id FROM person)),
counts AS (
    SELECT 'film_work' AS table_name, (SELECT count(*) FROM film_work) AS rows_before,
        (SELECT count(*) FROM film_work WHERE id IN (SELECT id FROM df)) AS rows_deleted
    UNION ALL SELECT 'genre', (SELECT count(*) FROM genre), (SELECT count(*) FROM genre WHERE id IN (SELECT id FROM dg))
    UNION ALL SELECT 'person', (SELECT count(*) FROM person), (SELECT count(*) FROM person WHERE id IN (SELECT id FROM dp))
    UNION ALL SELECT 'genre_film_work', (SELECT count(*) FROM genre_film_work),
        (SELECT count(*) FROM genre_film_work WHERE film_work_id IN (SELECT id FROM df) OR genre_id IN (SELECT id FROM dg))
    UNION ALL SELECT 'person_film_work', (SELECT count(*) FROM person_film_work),
        (SELECT count(*) FROM person_film_work WHERE film_work_id IN (SELECT id FROM df) OR person_id IN (SELECT id FROM dp))
)
SELECT table_name, rows_before, rows_deleted, rows_before - rows_deleted AS rows_after FROM counts
"""


# --- schema evolution -------------------------------------------------------------------

def evolve_film_rows(stored_v1: DataFrame, current: DataFrame) -> DataFrame:
    """Film rows of both schema versions in the current schema.

    First-version rows gain ``certificate`` = ``''`` and ``file_path`` NULL;
    current rows are unchanged.
    """
    upgraded = stored_v1.withColumns({"certificate": F.lit(""),
                                      "file_path": F.lit(None).cast("string")})
    cols = schemas.FILM_WORK.fieldNames()
    return upgraded.select(*cols).unionByName(current.select(*cols))


def evolve_person_rows(stored_v1: DataFrame, current: DataFrame) -> DataFrame:
    """Person rows of both versions in the current schema (``gender`` NULL)."""
    cols = schemas.PERSON.fieldNames()
    return (stored_v1.withColumn("gender", F.lit(None).cast("string")).select(*cols)
            .unionByName(current.select(*cols)))


# --- stale documents -----------------------------------------------------------------------

NAME_DOCUMENT_FIELDS = ("actors", "actors_names", "director", "writers", "writers_names")
MAX_NAME_LENGTH = 255


def person_renames(edits: DataFrame, person: DataFrame) -> DataFrame:
    """The latest valid rename of each existing person: (id, new_name)."""
    renames = (distinct_edits(edits)
               .where((F.col("entity") == "person") & (F.col("action") == "save")
                      & F.array_contains("set_fields", "full_name")
                      & F.col("full_name").isNotNull()
                      & (F.length("full_name") <= MAX_NAME_LENGTH))
               .join(person.select(F.col("id").alias("row_id")), "row_id", "left_semi"))
    latest = renames.groupBy("row_id").agg(
        F.max_by("full_name", F.struct("edited_at", "edit_id")).alias("new_name"))
    return latest.withColumnRenamed("row_id", "id")


def stale_documents(catalog: Catalog, renames: DataFrame) -> DataFrame:
    """Films whose document changes once the renames apply, with the changed fields.

    Only films crediting a renamed person can change, so both versions of
    the document are built for those films alone.
    """
    renames = materialize(renames, "renames")
    renamed_people = (catalog.person.join(renames, "id", "left")
                      .withColumn("full_name", F.coalesce("new_name", "full_name"))
                      .drop("new_name"))
    people = renames.select(F.col("id").alias("person_id"))
    credits = sift(catalog.person_film_work, "person_id", people, people.count())
    touched = materialize(credits.join(people, "person_id", "left_semi")
                          .select(F.col("film_work_id").alias("id")).distinct(), "touched-films")
    films = catalog.film_work.join(touched, "id", "left_semi")
    # Names of people reach no genre, so the links to genres are left out.
    catalog = catalog.replace(genre_film_work=catalog.genre_film_work.where(F.lit(False)))
    old = film_documents(catalog, films, ids=touched)
    new = film_documents(catalog.replace(person=renamed_people), films, ids=touched)
    cmp = old.alias("o").join(new.alias("n"), "id")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"o.{f}").eqNullSafe(F.col(f"n.{f}")), F.lit(f)) for f in NAME_DOCUMENT_FIELDS]))
    return cmp.select("id", changed.alias("stale_fields")).where(F.size("stale_fields") > 0)


def stale_documents_sql(documents_sql: str) -> str:
    """Reference SQL (DuckDB): documents before and after the renames, compared."""
    renamed = documents_sql.replace("LEFT JOIN person p ON", "LEFT JOIN renamed_person p ON")
    return f"""
WITH e AS (SELECT DISTINCT ON (edit_id) * FROM catalog_edits),
r AS (
    SELECT row_id AS id, arg_max(full_name, (edited_at, edit_id)) AS new_name FROM e
    WHERE entity = 'person' AND action = 'save' AND list_contains(set_fields, 'full_name')
      AND full_name IS NOT NULL AND length(full_name) <= 255 AND row_id IN (SELECT id FROM person)
    GROUP BY row_id
),
renamed_person AS (
    SELECT p.id, coalesce(r.new_name, p.full_name) AS full_name, p.gender, p.created, p.modified
    FROM person p LEFT JOIN r ON r.id = p.id
),
o AS ({documents_sql}),
n AS ({renamed})
SELECT o.id, list_filter([
    CASE WHEN o.actors IS DISTINCT FROM n.actors THEN 'actors' END,
    CASE WHEN o.actors_names IS DISTINCT FROM n.actors_names THEN 'actors_names' END,
    CASE WHEN o.director IS DISTINCT FROM n.director THEN 'director' END,
    CASE WHEN o.writers IS DISTINCT FROM n.writers THEN 'writers' END,
    CASE WHEN o.writers_names IS DISTINCT FROM n.writers_names THEN 'writers_names' END],
    lambda x: x IS NOT NULL) AS stale_fields
FROM o JOIN n ON n.id = o.id
WHERE o.actors IS DISTINCT FROM n.actors OR o.actors_names IS DISTINCT FROM n.actors_names
   OR o.director IS DISTINCT FROM n.director OR o.writers IS DISTINCT FROM n.writers
   OR o.writers_names IS DISTINCT FROM n.writers_names
"""


STALE_DOCUMENTS_REPORT_SQL = stale_documents_sql(FILM_SEARCH_DOCUMENTS_SQL)
