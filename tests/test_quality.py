import pytest
from pyspark.sql import functions as F

from cinedex import jobs
from cinedex.operators import quality
from tests.helpers import assert_same, data_dir, duck

CASES = [
    (jobs.uniqueness_report, quality.UNIQUENESS_REPORT_SQL),
    (jobs.not_null_length_report, quality.NOT_NULL_LENGTH_REPORT_SQL),
    (jobs.rating_range_report, quality.RATING_RANGE_REPORT_SQL),
    (jobs.enumeration_report, quality.ENUMERATION_REPORT_SQL),
    (jobs.orphan_links_report, quality.ORPHAN_LINKS_REPORT_SQL),
    (jobs.catalog_quality_summary, quality.CATALOG_QUALITY_SUMMARY_SQL),
    (jobs.credit_role_summary, quality.CREDIT_ROLE_SUMMARY_SQL),
    (jobs.person_filmography, quality.PERSON_FILMOGRAPHY_SQL),
    (jobs.films_missing_links, quality.FILMS_MISSING_LINKS_SQL),
    (jobs.namesake_people_report, quality.NAMESAKE_PEOPLE_REPORT_SQL),
    (jobs.genre_name_conflicts, quality.GENRE_NAME_CONFLICTS_SQL),
    (jobs.near_namesake_people, quality.NEAR_NAMESAKE_PEOPLE_SQL),
    (jobs.modified_tie_groups, quality.MODIFIED_TIE_GROUPS_SQL),
    (jobs.edit_conflicts_report, quality.EDIT_CONFLICTS_REPORT_SQL),
    (jobs.deleted_films_in_index, quality.DELETED_FILMS_IN_INDEX_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference(spark, folder, job, sql):
    base = data_dir(folder)
    assert_same(job(spark, base), duck(base), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_is_exact_in_counts_and_close_in_distincts(spark, folder):
    base = data_dir(folder)
    con = duck(base)
    got = {(r.table_name, r.column_name): r for r in jobs.approx_catalog_profile(spark, base).collect()}
    for table in ["film_work", "genre", "person", "genre_film_work", "person_film_work"]:
        cols = [d[0] for d in con.execute(f"SELECT * FROM {table} LIMIT 0").description]
        for c in cols:
            rows, nulls, distinct = con.execute(
                f"SELECT count(*), count(*) - count({c}), count(DISTINCT {c}) FROM {table}").fetchone()
            r = got[(table, c)]
            assert (r.row_count, r.null_count) == (rows, nulls)
            assert abs(r.approx_distinct - distinct) <= 0.05 * max(distinct, 1)


def test_heavy_people_are_reported_with_close_counts(spark):
    base = data_dir("sf0.01")
    con = duck(base)
    total = con.execute("SELECT count(*) FROM person_film_work").fetchone()[0]
    truth = dict(con.execute("SELECT person_id, count(*) FROM person_film_work GROUP BY 1").fetchall())
    got = {r.person_id: r.approx_credits for r in jobs.approx_person_film_counts(spark, base).collect()}
    for pid, n in truth.items():
        if n >= 0.01 * total:
            assert pid in got
        if n < 0.005 * total:
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - truth[pid]) <= 0.02 * truth[pid]
