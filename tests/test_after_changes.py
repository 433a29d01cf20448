"""Jobs that build documents from changed tables, and plain change detection."""

import datetime as dt

from cinedex import jobs
from cinedex.operators import documents, sync
from cinedex.sources.tables import Catalog
from tests.helpers import assert_same, data_dir, duck, spark_rows


def test_films_changed_since(spark):
    base = data_dir("odd")
    assert_same(jobs.films_changed_since(spark, base), duck(base), sync.FILMS_CHANGED_SINCE_SQL)
    films = Catalog.read(spark, base).film_work
    moment = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    later = films.where("modified > timestamp '2024-01-01 00:00:00Z'").select("id", "modified")
    assert spark_rows(sync.changed_since(films, moment)) == spark_rows(later) != []


def test_documents_after_edits_show_the_edited_tables(spark, tmp_path):
    target = str(tmp_path / "edited")
    got = jobs.documents_after_edits(spark, data_dir("odd"), target)
    assert spark_rows(got) == spark_rows(documents.film_documents(Catalog.read(spark, target)))


def test_documents_after_migration_show_old_and_new_films(spark, tmp_path):
    base, target = data_dir("odd"), str(tmp_path / "migrated")
    got = jobs.documents_after_migration(spark, base, target)
    old, new = Catalog.read(spark, base), Catalog.read(spark, target)
    both = Catalog(**{name: old.table(name).unionByName(new.table(name)) for name in Catalog.TABLES})
    assert spark_rows(got) == spark_rows(documents.film_documents(both))
    assert got.count() == old.film_work.count() + new.film_work.count() > old.film_work.count()
