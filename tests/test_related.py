import re

import pytest

from cinedex import jobs
from cinedex.operators import related
from cinedex.sources.tables import Catalog
from tests.helpers import assert_same, data_dir, duck, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_related_films(spark, folder):
    assert_same(jobs.related_films(spark, data_dir(folder)), duck(data_dir(folder)), related.RELATED_FILMS_SQL)


@pytest.mark.parametrize("busy_from", [1, 3, 40])
def test_who_counts_as_busy_changes_nothing(spark, busy_from):
    base = data_dir("sf0.001")
    assert_same(related.related_films(Catalog.read(spark, base), busy_from=busy_from), duck(base),
                related.RELATED_FILMS_SQL)


def test_a_film_has_few_busy_people(spark):
    # Ten people share 30 films; one of them has 5 films more, and three others 20 of their own.
    credits = [(f"f{i:02}", f"p{p}") for i in range(30) for p in range(10)]
    credits += [(f"g{i:02}", "p0") for i in range(5)] + [(f"h{i:02}", f"q{p}") for i in range(20) for p in range(3)]
    people = spark.createDataFrame(credits, "film string, person string")
    busy = related.busy_people(people, busy_from=10)
    assert {tuple(r) for r in busy.collect()} == {c for c in credits if c[1] == "p0"}


def test_no_task_pairs_the_films_of_a_busy_person(spark):
    """All pairs of 3,000 films with one person in common would be nine million."""
    films = spark.range(3000).selectExpr("format_string('f%04d', id) AS id")
    credits = films.selectExpr("id AS film_work_id", "'star' AS person_id").unionByName(
        films.where("id < 'f0003'").selectExpr("id AS film_work_id", "'extra' AS person_id"))
    people = spark.createDataFrame([("star",), ("extra",)], "id string")
    catalog = Catalog(films, people, people, credits, credits)
    found = related.related_films(catalog, k=3)
    rows = spark_rows(found.where("film_id in ('f0001', 'f2999')"))
    assert rows == [("f0001", 1, "f0000", 2), ("f0001", 2, "f0002", 2), ("f0001", 3, "f0003", 1),
                    ("f2999", 1, "f0000", 1), ("f2999", 2, "f0001", 1), ("f2999", 3, "f0002", 1)]
    assert found.count() == 9000


def test_pairs_of_films_are_moved_as_numbers(spark):
    found = related.related_films(Catalog.read(spark, data_dir("sf0.001")))
    plan = found._jdf.queryExecution().executedPlan().toString()
    pairs = [line for line in plan.splitlines() if re.search(r"Exchange hashpartitioning\(a#\d+L?, b#", line)]
    assert pairs and all(re.search(r"\(a#\d+L, b#\d+L,", line) for line in pairs)
