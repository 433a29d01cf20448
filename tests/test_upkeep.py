import datetime as dt

import pytest
from pyspark.sql import functions as F

from cinedex.operators import documents, upkeep
from cinedex.sources.docstore import CursorLog, DocumentStore
from cinedex.sources.tables import Catalog
from tests.helpers import data_dir, spark_rows


@pytest.fixture
def catalog(spark):
    return Catalog.read(spark, data_dir("odd"))


@pytest.fixture
def store(spark, catalog, tmp_path):
    """A store that holds every film's document."""
    out = DocumentStore(spark, str(tmp_path / "store"))
    out.create()
    out.upsert(documents.film_documents(catalog), "all")
    return out


def test_documents_of_deleted_films_go_and_can_return(catalog, store):
    every = spark_rows(store.read())
    left = catalog.film_work.where(~F.col("id").startswith("a"))
    kept = spark_rows(documents.film_documents(catalog, left))
    assert upkeep.delete_removed_documents(left, store).count() == len(every) - len(kept) > 0
    assert spark_rows(store.read()) == kept
    assert upkeep.delete_removed_documents(left, store).count() == 0
    assert spark_rows(store.read()) == kept
    store.upsert(documents.film_documents(catalog), "again")
    assert spark_rows(store.read()) == every


def test_reconciling_repairs_every_fault_once(spark, catalog, store):
    docs = documents.film_documents(catalog)
    assert upkeep.reconcile(docs, store).count() == 0
    first, second, third = [r.id for r in docs.where("title != '' and title is not null").orderBy("id").limit(3).collect()]
    store.delete(docs.where(F.col("id") == first).select("id"))
    store.upsert(docs.where(F.col("id") == second).withColumns({"title": F.lit(None), "genre": F.lit(None)}), "faulty")
    store.upsert(docs.where(F.col("id") == third).withColumn("id", F.lit("unknown")), "faulty")
    found = {r.id: (r.state, r.fields) for r in upkeep.reconcile(docs, store).collect()}
    assert found == {first: ("missing", []), second: ("different", ["genre", "title"]), "unknown": ("surplus", [])}
    assert spark_rows(store.read()) == spark_rows(docs)
    assert upkeep.reconcile(docs, store).count() == 0


def test_changes_reach_films_through_people_and_removed_links(spark, catalog, store, tmp_path):
    cursors = CursorLog(spark, str(tmp_path / "cursor"))
    late = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    nothing = spark.createDataFrame([], "film_work_id string, removed_at timestamp")
    assert upkeep.sync_reached_films(catalog, nothing, store, cursors, late).count() == 0
    assert cursors.latest() is None
    credit = catalog.person_film_work.join(catalog.film_work.select(F.col("id").alias("film_work_id")), "film_work_id",
                                           "left_semi").where("role = 'actor'").orderBy("id").first()
    later = late + dt.timedelta(days=1)
    people = catalog.person.withColumn("modified", F.when(F.col("id") == credit.person_id, F.lit(later))
                                       .otherwise(F.col("modified")))
    other = catalog.film_work.orderBy(F.desc("id")).first().id
    removed = spark.createDataFrame([(other, later), ("unknown", later)], nothing.schema)
    rebuilt = upkeep.sync_reached_films(catalog.replace(person=people), removed, store, cursors, late)
    credited = catalog.person_film_work.where(F.col("person_id") == credit.person_id).select("film_work_id").distinct()
    films = {r.id for r in catalog.film_work.collect()}
    assert {r.id for r in rebuilt.collect()} == ({r[0] for r in credited.collect()} & films) | {other}
    assert cursors.latest() is not None
