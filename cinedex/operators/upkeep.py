"""Keeping the document store true to the catalog beyond changed films: deleted
films, changes that reach a document through its people, genres or links, and
a full comparison that repairs what differs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinedex.operators.documents import film_documents
from cinedex.plans.joins import sift, split_hot_join
from cinedex.session import materialize
from cinedex.sources.docstore import CursorLog, DocumentStore
from cinedex.sources.tables import Catalog


def delete_removed_documents(film_work: DataFrame, store: DocumentStore) -> DataFrame:
    """Delete every stored document whose film has left ``film_work``; returns their ids."""
    gone = materialize(store.read().select("id").join(film_work.select("id"), "id", "left_anti"), "gone")
    store.delete(gone)
    return gone


def films_reached_by_changes(catalog: Catalog, removed_links: DataFrame, after: dt.datetime) -> DataFrame:
    """Films whose document may have changed after a time: id, changed_at (the latest change).

    A film is reached by its own change, by a new or removed link and by a change
    of a person or genre it is linked to. ``removed_links`` has film_work_id and
    removed_at. Only changed people and genres are joined to the links.
    """
    def recent(rows: DataFrame, key: str, time: str) -> DataFrame:
        return rows.where(F.col(time) > F.lit(after)).select(F.col(key).alias("id"), F.col(time).alias("changed_at"))

    reached = recent(catalog.film_work, "id", "modified").unionByName(
        recent(removed_links, "film_work_id", "removed_at"))
    for links, key, parent in ((catalog.person_film_work, "person_id", catalog.person),
                               (catalog.genre_film_work, "genre_id", catalog.genre)):
        changed = recent(parent, "id", "modified").withColumnRenamed("id", "_parent")
        reaching = sift(links.select("film_work_id", key), key, changed.select("_parent"), changed.count())
        through = split_hot_join(reaching, changed, key, "_parent")
        reached = reached.unionByName(recent(links, "film_work_id", "created")).unionByName(
            through.select(F.col("film_work_id").alias("id"), "changed_at"))
    return reached.groupBy("id").agg(F.max("changed_at").alias("changed_at")).join(
        catalog.film_work.select("id"), "id", "left_semi")


def sync_reached_films(catalog: Catalog, removed_links: DataFrame, store: DocumentStore,
                       cursors: CursorLog, after: dt.datetime) -> DataFrame:
    """Rebuild and upsert the documents of all films that changes after a time reach.

    The time of the latest change is saved as the cursor once the documents are
    written; without any change it stays. Returns the rebuilt documents.
    """
    reached = materialize(films_reached_by_changes(catalog, removed_links, after), "reached")
    films = catalog.film_work.join(reached.select("id"), "id", "left_semi")
    written = store.batch(store.upsert(film_documents(catalog, films, ids=reached), "reached"))
    latest = reached.orderBy(F.desc("changed_at"), F.desc("id")).first()
    if latest:
        cursors.save(latest.changed_at.astimezone(dt.timezone.utc), latest.id)
    return written


def reconcile(documents: DataFrame, store: DocumentStore) -> DataFrame:
    """Compare the store with the ``documents`` it should hold, and repair it.

    Returns one row per id at fault: id, state (missing, surplus or different)
    and the sorted names of differing fields. NULL equals NULL; NULL, an empty
    list and a list of NULL differ. Missing and different documents are upserted,
    surplus ones deleted, so a second run returns no rows.
    """
    names = sorted(c for c in documents.columns if c != "id")
    wanted = documents.select("id", F.struct(*names).alias("want"))
    stored = store.read().select("id", F.struct(*names).alias("have"))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"want.{c}").eqNullSafe(F.col(f"have.{c}")), F.lit(c)) for c in names]))
    state = (F.when(F.col("have").isNull(), "missing").when(F.col("want").isNull(), "surplus")
             .when(F.size(differing) > 0, "different"))
    compared = wanted.join(stored, "id", "full").select(
        "id", state.alias("state"),
        F.when(state == "different", differing).otherwise(F.array().cast("array<string>")).alias("fields"))
    faults = materialize(compared.where("state is not null"), "faults")
    store.upsert(documents.join(faults.where("state != 'surplus'").select("id"), "id", "left_semi"), "repaired")
    store.delete(faults.where("state = 'surplus'").select("id"))
    return faults
