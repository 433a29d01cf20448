"""Word positions, person documents and statistics against SQL, and their own edge cases."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from cinedex import jobs
from cinedex.operators import people, statistics
from cinedex.sources.docstore import CursorLog, DocumentStore
from tests.helpers import assert_same, data_dir, duck, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (jobs.catalog_statistics, statistics.CATALOG_STATISTICS_SQL),
    (jobs.person_search_documents, people.PERSON_SEARCH_DOCUMENTS_SQL)])
def test_results(spark, folder, job, sql):
    assert_same(job(spark, data_dir(folder)), duck(data_dir(folder)), sql)


def test_a_second_sync_of_people_changes_nothing(spark, tmp_path):
    first = spark_rows(jobs.person_search_documents(spark, data_dir("odd"), str(tmp_path)))
    assert spark_rows(jobs.person_search_documents(spark, data_dir("odd"), str(tmp_path))) == first
    assert DocumentStore(spark, str(tmp_path), people.PERSON_DOCUMENT).versions().select("batch").distinct().count() == 1


def test_cursors_keep_the_repeated_hour_apart(spark, tmp_path, monkeypatch):
    """In New York 2 November 2025 has the hour from 1:00 twice: from 5:00 and from 6:00 UTC."""
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        cursors = CursorLog(spark, str(tmp_path / "cursor"))
        for hour in (5, 6):
            moment = dt.datetime(2025, 11, 2, hour, 30, tzinfo=dt.timezone.utc)
            cursors.save(moment, "x")
            assert cursors.latest() == (moment, "x")
            assert spark.range(1).select(F.lit(cursors.latest()[0]) == F.timestamp_micros(
                F.lit(int(moment.timestamp()) * 10**6))).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
