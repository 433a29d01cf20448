import pytest
from pyspark.sql import functions as F

from cinedex.functions.ids import pack_id, unpack_id
from cinedex.operators import documents
from cinedex.sources.tables import Catalog
from tests.helpers import assert_same, data_dir, duck, spark_rows


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_film_search_documents_match_reference(spark, folder):
    base = data_dir(folder)
    df = documents.film_documents(Catalog.read(spark, base))
    assert_same(df, duck(base), documents.FILM_SEARCH_DOCUMENTS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_api_movie_records_match_reference(spark, folder):
    base = data_dir(folder)
    df = documents.api_movie_records(Catalog.read(spark, base))
    assert_same(df, duck(base), documents.API_MOVIE_RECORDS_SQL)


def test_credited_people_are_moved_once(spark):
    # Made-up credits: one person in two roles, one missing person, one role that documents leave out.
    credits = spark.createDataFrame([("f", "p", "actor"), ("f", "p", "writer"), ("f", "p", "actor"), ("f", "gone", "director"),
                                     ("f", "q", "actor"), ("f", "q", "editor")], "film_work_id string, person_id string, role string")
    people = spark.createDataFrame([("p", "Ann"), ("q", "Ann")], "id string, full_name string")
    lists = documents.credit_lists(credits, people)
    assert lists._jdf.queryExecution().executedPlan().toString().count("partial_collect_set(") == 1
    row = lists.first()
    assert [tuple(p) for p in row.actor_objects] == [("p", "Ann"), ("q", "Ann")] and row.actor_names == ["Ann"]
    assert row.writer_names == ["Ann"] and row.director_names == [] and row.has_director


def test_ids_are_packed_and_read_back(spark):
    uuid = "0fc1a2b3-0000-4c1c-9eb6-68058491048a"
    ids = [uuid, uuid.upper(), uuid + "\n", uuid.replace("-", ""), "sixteen letters.", "", "é", None]
    rows = spark.createDataFrame([(i,) for i in ids], "id string").select("id", pack_id(F.col("id")).alias("packed"))
    rows = rows.select("id", F.octet_length("packed").alias("n"), unpack_id(F.col("packed")).alias("back")).collect()
    assert [r.back for r in rows] == ids and [r.n for r in rows if r.n == 16] == [16] and rows[0].n == 16


def test_documents_of_most_films_move_links_no_more_often(spark, monkeypatch):
    catalog = Catalog.read(spark, data_dir("sf0.001"))
    monkeypatch.setattr(documents, "MAX_SENT_FILMS", 10)
    some = documents.film_documents(catalog, catalog.film_work.where("id > '1'"))
    assert "LeftSemi" not in some._jdf.queryExecution().optimizedPlan().toString()
    assert spark_rows(some) == spark_rows(documents.film_documents(catalog).where("id > '1'"))
    few = documents.film_documents(catalog, catalog.film_work.where("id < '4'"))
    assert "LeftSemi" in few._jdf.queryExecution().optimizedPlan().toString()
    assert spark_rows(few) == spark_rows(documents.film_documents(catalog).where("id < '4'"))
