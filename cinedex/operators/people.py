"""The second search index: one document per person with their films and roles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinedex.plans.joins import split_hot_join
from cinedex.schemas import PERSON_DOCUMENT
from cinedex.sources.tables import Catalog

ROLES = ("actor", "director", "writer")


def person_documents(catalog: Catalog, people: DataFrame | None = None) -> DataFrame:
    """One document per person (of ``people`` when given): id, full_name and films by id.

    A film is listed once, with the person's different roles in it. Only the roles of ``ROLES`` count,
    and only films that exist; a person without any has an empty list.
    """
    everyone = catalog.person if people is None else people
    credits = catalog.person_film_work.where(F.col("role").isin(*ROLES)).select("person_id", "film_work_id", "role")
    if people is not None:
        credits = credits.join(people.select(F.col("id").alias("person_id")), "person_id", "left_semi")
    roles = credits.groupBy("person_id", "film_work_id").agg(F.array_sort(F.collect_set("role")).alias("roles"))
    films = catalog.film_work.select(F.col("id").alias("film_id"), "title")
    entry = F.struct("film_id", "title", "roles")
    listed = split_hot_join(roles, films, "film_work_id", "film_id").groupBy(F.col("person_id").alias("id")).agg(
        F.array_sort(F.collect_list(entry)).alias("films"))
    none = F.array().cast(PERSON_DOCUMENT["films"].dataType)
    return everyone.join(listed, "id", "left").select("id", "full_name", F.coalesce("films", none).alias("films"))


PERSON_SEARCH_DOCUMENTS_SQL = """
WITH r AS (
    SELECT person_id, f.id AS film_id, title, list_sort(list(DISTINCT role)) AS roles
    FROM person_film_work c JOIN film_work f ON f.id = c.film_work_id
    WHERE role IN ('actor', 'director', 'writer') GROUP BY ALL),
l AS (SELECT person_id, list({'film_id': film_id, 'title': title, 'roles': roles} ORDER BY film_id) AS films FROM r GROUP BY 1)
SELECT id, full_name, coalesce(films, []) AS films FROM person LEFT JOIN l ON person_id = id
"""
