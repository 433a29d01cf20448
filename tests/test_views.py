import math

import pytest
from pyspark.sql import functions as F

from cinedex import jobs
from cinedex.operators import documents, views
from cinedex.sources.tables import Catalog
from tests.helpers import assert_same, data_dir, duck, spark_rows

CASES = [
    (jobs.admin_film_list, views.ADMIN_FILM_LIST_SQL),
    (jobs.admin_genre_list, views.ADMIN_GENRE_LIST_SQL),
    (jobs.admin_person_list, views.ADMIN_PERSON_LIST_SQL),
    (jobs.films_by_type, views.FILMS_BY_TYPE_SQL),
    (jobs.film_child_rows, views.FILM_CHILD_ROWS_SQL),
    (jobs.api_page_metadata, views.API_PAGE_METADATA_SQL),
    (jobs.api_record_contract_check, views.API_RECORD_CONTRACT_CHECK_SQL),
    (jobs.documents_sorted_by_title, views.DOCUMENTS_SORTED_BY_TITLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_view_matches_reference(spark, job, sql):
    base = data_dir("odd")
    assert_same(job(spark, base), duck(base), sql)


def test_sorted_admin_list_puts_nulls_last_ascending_and_first_descending(spark):
    base = data_dir("sf0.01")
    con = duck(base)
    for direction, nulls in (("asc", "NULLS LAST"), ("desc", "NULLS FIRST")):
        df = jobs.admin_film_list(spark, base, sort="rating", direction=direction)
        sql = (f"SELECT id, title, type, creation_date, rating, "
               f"CAST((rn - 1) // 100 + 1 AS INTEGER) AS page, CAST((rn - 1) % 100 + 1 AS INTEGER) AS position "
               f"FROM (SELECT *, row_number() OVER (ORDER BY rating {direction.upper()} {nulls}, id DESC) AS rn "
               f"FROM film_work)")
        assert_same(df, con, sql)


def test_api_pages_partition_the_catalog(spark):
    base = data_dir("sf0.01")
    catalog = Catalog.read(spark, base)
    count = catalog.film_work.count()
    total = math.ceil(count / 50)
    first = jobs.api_movie_page(spark, base).collect()
    second = jobs.api_movie_page(spark, base, page=2).collect()
    last = jobs.api_movie_page(spark, base, page="last").collect()
    assert {(r.prev, r.next, r.page) for r in first} == {(None, 2, 1)}
    assert {(r.prev, r.next) for r in second} == {(1, 3)}
    assert {(r.prev, r.next, r.total_pages) for r in last} == {(total - 1, None, total)}
    assert len(first) == 50 and len(last) == count - (total - 1) * 50
    ids = sorted(r.id for r in catalog.film_work.select("id").collect())
    assert [r.id for r in sorted(first, key=lambda r: r.position)] == ids[:50]
    assert [r.id for r in sorted(second, key=lambda r: r.position)] == ids[50:100]
    assert [r.id for r in sorted(last, key=lambda r: r.position)] == ids[(total - 1) * 50:]
    middle = jobs.api_movie_page(spark, base, page=total // 2).collect()
    assert [r.id for r in sorted(middle, key=lambda r: r.position)] == ids[(total // 2 - 1) * 50:total // 2 * 50]
    records = {r.id: r for r in documents.api_movie_records(catalog).collect()}
    for r in first:
        assert r.genres == records[r.id].genres and r.actors == records[r.id].actors
    for bad in (0, total + 1, "two"):
        with pytest.raises(ValueError):
            jobs.api_movie_page(spark, base, page=bad)


def test_lookup_is_exact(spark):
    base = data_dir("sf0.01")
    first = jobs.api_movie_lookup(spark, base).collect()
    assert len(first) == 1
    film_id = first[0].id
    assert jobs.api_movie_lookup(spark, base, film_id).count() == 1
    for bad in ("0000", film_id.upper(), f" {film_id}", film_id[:8]):
        assert jobs.api_movie_lookup(spark, base, bad).count() == 0


def test_change_order_positions_documents(spark):
    base = data_dir("odd")
    got = jobs.documents_in_change_order(spark, base)
    sql = ("WITH d AS (" + documents.FILM_SEARCH_DOCUMENTS_SQL + ") "
           "SELECT d.*, row_number() OVER (ORDER BY f.modified, f.id) AS position "
           "FROM d JOIN film_work f ON f.id = d.id")
    assert_same(got, duck(base), sql)
