import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinedex import jobs
from cinedex.operators import documents, export, sync
from cinedex.sources.docstore import CursorLog, DocumentStore
from cinedex.sources.tables import Catalog
from tests.helpers import assert_same, data_dir, duck, spark_rows


def test_first_batch_and_cursor_match_reference(spark):
    base = data_dir("odd")
    con = duck(base)
    assert_same(jobs.oldest_changes_batch(spark, base), con, sync.OLDEST_CHANGES_BATCH_SQL)
    assert_same(jobs.sync_high_water_mark(spark, base), con, sync.SYNC_HIGH_WATER_MARK_SQL)


def test_cursor_breaks_ties_by_id(spark):
    base = data_dir("sf0.01")
    film = Catalog.read(spark, base).film_work
    seen, cursor = [], None
    for _ in range(3):
        batch = sync.oldest_changes(film, cursor, 100).collect()
        seen += [r.id for r in batch]
        mark = sync.high_water_mark(film, cursor, 100).collect()[0]
        cursor = (mark.new_cursor_modified, mark.new_cursor_id)
    expected = [r.id for r in film.orderBy("modified", "id").limit(300).collect()]
    assert seen == expected


def test_empty_batch_keeps_cursor(spark):
    base = data_dir("sf0.01")
    film = Catalog.read(spark, base).film_work
    top = film.agg(F.max(F.struct("modified", "id")).alias("c")).collect()[0].c
    mark = sync.high_water_mark(film, (top.modified, top.id)).collect()[0]
    assert (mark.batch_films, mark.new_cursor_modified, mark.new_cursor_id) == (0, top.modified, top.id)


def test_backfill_and_syncs_equal_documents(spark):
    base = data_dir("odd")
    expected = spark_rows(jobs.film_search_documents(spark, base))
    assert spark_rows(jobs.full_document_backfill(spark, base)) == expected
    assert spark_rows(jobs.ensure_document_table(spark, base)) == expected
    assert spark_rows(jobs.resume_sync_after_stop(spark, base, stop_after=4)) == expected
    assert spark_rows(jobs.generic_entity_sync(spark, base)) == expected
    with pytest.raises(FileNotFoundError):
        jobs.ensure_document_table(spark, base, create=False)


def test_backfill_twice_gives_same_store(spark, tmp_path):
    base = data_dir("sf0.001")
    first = spark_rows(jobs.full_document_backfill(spark, base, store=str(tmp_path / "s")))
    second = spark_rows(jobs.full_document_backfill(spark, base, store=str(tmp_path / "s")))
    assert first == second


def test_incremental_sync_returns_changed_documents_and_cursor(spark):
    base = data_dir("odd")
    got = jobs.incremental_document_sync(spark, base)
    film = Catalog.read(spark, base).film_work
    top = film.agg(F.max(F.struct("modified", "id")).alias("c")).collect()[0].c
    rows = got.collect()
    assert len(rows) == film.count()
    assert {(r.new_cursor_modified, r.new_cursor_id) for r in rows} == {(top.modified, top.id)}
    again = jobs.incremental_document_sync(spark, base, cursor=(top.modified, top.id))
    assert again.count() == 0


def test_catch_up_rounds_cover_every_film_once(spark):
    base = data_dir("odd")
    report = jobs.batched_catch_up_sync(spark, base).orderBy("batch_no").collect()
    n = Catalog.read(spark, base).film_work.count()
    assert sum(r.film_count for r in report) == n
    assert all(r.film_count == 100 for r in report[:-1])
    assert [r.batch_no for r in report] == list(range(1, len(report) + 1))


def _replay_timestamp_cursor(times, k=100):
    times = sorted(times)
    out, b, r = [], 0, 0
    while b < len(times):
        t = min(b + k, len(times))
        m = times[t - 1]
        end = t
        while end < len(times) and times[end] == m:
            end += 1
        r += 1
        if end > t:
            out.append((r, m, end - t))
        b = end
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_timestamp_cursor_losses_match_replay(spark, folder):
    base = data_dir(folder)
    film = Catalog.read(spark, base).film_work
    times = [r.modified for r in film.select("modified").collect()]
    expected = _replay_timestamp_cursor(times)
    got = sorted(tuple(r) for r in jobs.timestamp_cursor_loss_report(spark, base).collect())
    assert got == expected
    small = sorted(tuple(r) for r in sync.timestamp_cursor_losses(film, 100, block_groups=7).collect())
    assert small == expected


def test_bulk_export_round_trips_documents(spark):
    base = data_dir("odd")
    docs = {r.id: r.asDict(recursive=True) for r in jobs.film_search_documents(spark, base).collect()}
    actions = jobs.bulk_index_export(spark, base).collect()
    assert len(actions) == len(docs)
    for a in actions:
        assert a._index == "movies"
        source = json.loads(a._source)
        assert set(source) == set(docs[a._id])
        for key, value in source.items():
            if key == "imdb_rating" and value is not None:
                assert abs(value - docs[a._id][key]) < 1e-9
            else:
                assert value == docs[a._id][key], key


def test_unkeyed_append_adds_copies(spark, tmp_path):
    import re
    base = data_dir("sf0.001")
    folder = str(tmp_path / "unkeyed")
    first = jobs.append_unkeyed_documents(spark, base, folder=folder).collect()
    n = Catalog.read(spark, base).film_work.count()
    assert len(first) == n and len({r._id for r in first}) == n and len({r.id for r in first}) == n
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}", r._id)
               for r in first)
    second = jobs.append_unkeyed_documents(spark, base, folder=folder).collect()
    assert len(second) == 2 * n and {r._id for r in first} <= {r._id for r in second}


def test_compaction_keeps_latest_documents(spark, tmp_path):
    base = data_dir("odd")
    expected = spark_rows(jobs.film_search_documents(spark, base))
    compacted = jobs.compact_document_store(spark, base, store=str(tmp_path / "s"), target=str(tmp_path / "c"))
    assert spark_rows(compacted) == expected
    versions = spark.read.parquet(str(tmp_path / "c" / "documents"))
    assert versions.count() == len(expected)


def test_syncs_into_one_store_keep_earlier_documents(spark, tmp_path):
    """A backfill, a look-back sync and a later incremental sync share one store."""
    base, store = data_dir("sf0.001"), str(tmp_path / "s")
    expected = spark_rows(jobs.full_document_backfill(spark, base, store=store))
    jobs.lookback_incremental_sync(spark, base, store=store)
    jobs.incremental_document_sync(spark, base, cursor=jobs.LOOKBACK_CURSOR, store=store)
    assert spark_rows(DocumentStore(spark, store).read()) == expected


def test_catch_up_resumes_after_the_last_finished_slice(spark, tmp_path, monkeypatch):
    base = data_dir("sf0.001")
    catalog = Catalog.read(spark, base)
    store, cursors = DocumentStore(spark, str(tmp_path / "s")), CursorLog(spark, str(tmp_path / "c"))
    upsert, calls = DocumentStore.upsert, []

    def fails_second(self, docs, batch):
        calls.append(batch)
        if len(calls) == 2:
            raise OSError("the write failed")
        return upsert(self, docs, batch)

    monkeypatch.setattr(DocumentStore, "upsert", fails_second)
    with pytest.raises(OSError):
        sync.catch_up_sync(catalog, store, cursors, batch_size=50, slice_rounds=2)
    left = sync.catch_up_sync(catalog, store, cursors, batch_size=50, slice_rounds=2)
    films = catalog.film_work.count()
    assert sum(r.film_count for r in left.collect()) == films - 100
    assert store.read().count() == films


def test_catch_up_finds_the_films_of_a_slice_without_a_join(spark, tmp_path, monkeypatch):
    catalog = Catalog.read(spark, data_dir("sf0.001"))
    build, batches = documents.film_documents, []

    def building(catalog, films):
        batches.append(films)
        return build(catalog, films)

    monkeypatch.setattr(sync, "film_documents", building)
    store, cursors = DocumentStore(spark, str(tmp_path / "s")), CursorLog(spark, str(tmp_path / "c"))
    report = sync.catch_up_sync(catalog, store, cursors, batch_size=7, slice_rounds=3).collect()
    assert not any("Join" in films._jdf.queryExecution().optimizedPlan().toString() for films in batches)
    sizes = {r.batch_no: r.film_count for r in report}
    assert [films.count() for films in batches] == [
        sum(sizes.get(n, 0) for n in range(first, first + 3)) for first in range(1, len(sizes) + 1, 3)]


def test_reading_a_store_moves_no_documents(spark, tmp_path):
    # Made-up documents: b is stored twice, c is deleted and d stored again after that.
    store = DocumentStore(spark, str(tmp_path / "store"), StructType.fromDDL("id string, title string"))
    store.create()

    def docs(**titles):
        return spark.createDataFrame(list(titles.items()), "id string, title string")

    store.upsert(docs(a="a1", b="b1", c="c1", d="d1"), "first")
    store.delete(docs(c="", d="").select("id"))
    store.upsert(docs(b="b2", d="d2"), "second")
    read = store.read()
    assert sorted(map(tuple, read.collect())) == [("a", "a1"), ("b", "b2"), ("d", "d2")]
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert not any("Aggregate" in line and "title" in line for line in plan.splitlines())
