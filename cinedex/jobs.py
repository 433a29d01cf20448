"""Catalog jobs: each reads the tables under a base folder and returns a DataFrame.

Every function takes the session and the folder holding the tables (one
Parquet file or folder per table, named after it) plus optional
parameters with production defaults.  Jobs that write (document stores,
catalog tables, quarantines, cursors) take their output folder as a
parameter and otherwise create a fresh one inside the session's shared
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinedex.operators import (apply_edits, documents, export, genres, history, maintenance, migration, people, phrases,
                               quality, related, search, statistics, sync, views)
from cinedex.session import materialize, new_job_dir
from cinedex.streaming import jobs as streaming_jobs
from cinedex.sources.docstore import CursorLog, DocumentStore
from cinedex.sources.tables import Catalog, read_edits, read_search_queries, read_table, table_path

# Default cursor and window of the look-back sync: re-read the last week
# before the start of 2025 (UTC).
LOOKBACK_CURSOR = (dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc), "")
LOOKBACK = dt.timedelta(days=7)


# --- documents and records --------------------------------------------------------

def film_search_documents(spark: SparkSession, base: str) -> DataFrame:
    """Each film denormalized with its people and genres into one search document."""
    return documents.film_documents(Catalog.read(spark, base))


def api_movie_records(spark: SparkSession, base: str) -> DataFrame:
    """The public API's movie record of every film."""
    return documents.api_movie_records(Catalog.read(spark, base))


def related_films(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` films that share the most people with each film."""
    return related.related_films(Catalog.read(spark, base), k)


def catalog_statistics(spark: SparkSession, base: str) -> DataFrame:
    """Film counts and mean ratings by genre, type and year, with all subtotals."""
    return statistics.catalog_statistics(Catalog.read(spark, base))


# --- quality reports -----------------------------------------------------------------

def uniqueness_report(spark: SparkSession, base: str) -> DataFrame:
    """Ids and link keys held by more than one row."""
    return quality.uniqueness_report(Catalog.read(spark, base))


def not_null_length_report(spark: SparkSession, base: str) -> DataFrame:
    """NULLs in required columns and texts over their limits, per check."""
    return quality.not_null_length_report(Catalog.read(spark, base))


def rating_range_report(spark: SparkSession, base: str) -> DataFrame:
    """Films rated outside 0 to 100."""
    return quality.rating_range_report(Catalog.read(spark, base).film_work)


def enumeration_report(spark: SparkSession, base: str) -> DataFrame:
    """Film types, genders and roles outside their choice lists, with counts."""
    return quality.enumeration_report(Catalog.read(spark, base))


def orphan_links_report(spark: SparkSession, base: str) -> DataFrame:
    """Link rows whose film, genre or person is missing."""
    return quality.orphan_links_report(Catalog.read(spark, base))


def catalog_quality_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rows breaking each integrity and value rule, one row per rule."""
    return quality.catalog_quality_summary(Catalog.read(spark, base))


def credit_role_summary(spark: SparkSession, base: str) -> DataFrame:
    """Credits, films and people per stored role value."""
    return quality.credit_role_summary(Catalog.read(spark, base).person_film_work)


def person_filmography(spark: SparkSession, base: str) -> DataFrame:
    """Per person, distinct films in each role and other credits."""
    return quality.person_filmography(Catalog.read(spark, base))


def films_missing_links(spark: SparkSession, base: str) -> DataFrame:
    """Films whose documents will lack a genre, actor, director or writer."""
    return quality.films_missing_links(documents.film_lists(Catalog.read(spark, base)))


def namesake_people_report(spark: SparkSession, base: str) -> DataFrame:
    """Full names shared by several people."""
    return quality.namesake_people_report(Catalog.read(spark, base).person)


def genre_name_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Genre names equal up to case and surrounding spaces."""
    return quality.genre_name_conflicts(Catalog.read(spark, base).genre)


def near_namesake_people(spark: SparkSession, base: str) -> DataFrame:
    """Person names equal up to spacing and case but spelled differently."""
    return quality.near_namesake_people(Catalog.read(spark, base).person)


def modified_tie_groups(spark: SparkSession, base: str) -> DataFrame:
    """Modified times shared by several films."""
    return quality.modified_tie_groups(Catalog.read(spark, base).film_work)


def approx_catalog_profile(spark: SparkSession, base: str) -> DataFrame:
    """Rows, NULLs and approximate distinct values of every catalog column."""
    return quality.approx_catalog_profile(Catalog.read(spark, base))


def approx_person_film_counts(spark: SparkSession, base: str) -> DataFrame:
    """The people with the most credits and their credit counts."""
    return quality.approx_person_film_counts(Catalog.read(spark, base).person_film_work)


def edit_conflicts_report(spark: SparkSession, base: str) -> DataFrame:
    """Catalog rows touched by several distinct edits."""
    return quality.edit_conflicts_report(read_edits(spark, base))


def deleted_films_in_index(spark: SparkSession, base: str) -> DataFrame:
    """Deleted films whose documents stay searchable."""
    return quality.deleted_films_in_index(read_edits(spark, base), Catalog.read(spark, base).film_work)


# --- lists, paging and lookups -----------------------------------------------------------

def admin_film_list(spark: SparkSession, base: str, sort: str | None = None,
                    direction: str = "asc") -> DataFrame:
    """The admin film list, 100 per page, id descending unless sorted."""
    return views.admin_list(Catalog.read(spark, base).film_work, "film_work", sort, direction)


def admin_genre_list(spark: SparkSession, base: str, sort: str | None = None,
                     direction: str = "asc") -> DataFrame:
    """The admin genre list, 100 per page, id descending unless sorted."""
    return views.admin_list(Catalog.read(spark, base).genre, "genre", sort, direction)


def admin_person_list(spark: SparkSession, base: str, sort: str | None = None,
                      direction: str = "asc") -> DataFrame:
    """The admin person list, 100 per page, id descending unless sorted."""
    return views.admin_list(Catalog.read(spark, base).person, "person", sort, direction)


def films_by_type(spark: SparkSession, base: str, film_type: str = "movie") -> DataFrame:
    """Films of one type, compared exactly."""
    return views.films_by_type(Catalog.read(spark, base).film_work, film_type)


def film_child_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every film's genre links and credits as its admin page lists them."""
    return views.film_child_rows(Catalog.read(spark, base))


def api_movie_page(spark: SparkSession, base: str, page=None) -> DataFrame:
    """One page of the public movie list (page 1 by default, or 'last')."""
    return views.api_movie_page(Catalog.read(spark, base), page)


def api_page_metadata(spark: SparkSession, base: str) -> DataFrame:
    """Paging metadata of every page of the public movie list."""
    return views.api_page_metadata(Catalog.read(spark, base).film_work)


def api_movie_lookup(spark: SparkSession, base: str, film_id: str | None = None) -> DataFrame:
    """One film's public record by exact id (the first listed film by default)."""
    return views.api_movie_lookup(Catalog.read(spark, base), film_id)


def api_record_contract_check(spark: SparkSession, base: str) -> DataFrame:
    """Public records breaking the published response schema."""
    return views.api_record_contract_check(documents.api_movie_records(Catalog.read(spark, base)))


def documents_sorted_by_title(spark: SparkSession, base: str) -> DataFrame:
    """Films by exact title with their positions."""
    return views.documents_sorted_by_title(Catalog.read(spark, base).film_work)


def documents_in_change_order(spark: SparkSession, base: str) -> DataFrame:
    """Documents with their position in sync order, (modified, id)."""
    return views.documents_in_change_order(Catalog.read(spark, base))


# --- change detection and syncs -------------------------------------------------------------

def films_changed_since(spark: SparkSession, base: str, cursor=None) -> DataFrame:
    """Films modified strictly after a UTC timestamp (all films without one)."""
    return sync.changed_since(Catalog.read(spark, base).film_work, cursor)


def oldest_changes_batch(spark: SparkSession, base: str, cursor=None, k: int = sync.BATCH_SIZE) -> DataFrame:
    """The next sync batch: the k oldest changes after a (modified, id) cursor."""
    return sync.oldest_changes(Catalog.read(spark, base).film_work, cursor, k)


def sync_high_water_mark(spark: SparkSession, base: str, cursor=None, k: int = sync.BATCH_SIZE) -> DataFrame:
    """The cursor after the next sync batch."""
    return sync.high_water_mark(Catalog.read(spark, base).film_work, cursor, k)


def _store(spark: SparkSession, store: str | None, job: str):
    folder = store or new_job_dir(spark, job)
    return DocumentStore(spark, folder), CursorLog(spark, f"{folder}/cursor")


def incremental_document_sync(spark: SparkSession, base: str, cursor=None,
                              store: str | None = None) -> DataFrame:
    """Documents of films changed after a (modified, id) cursor, with the new
    cursor on every row, upserted into the store before the cursor is saved."""
    docs, cursors = _store(spark, store, "incremental-sync")
    docs.create()
    result = sync.film_sync(Catalog.read(spark, base), docs, cursors, cursor)
    return sync.with_cursor_columns(result.documents, result.cursor)


def lookback_incremental_sync(spark: SparkSession, base: str, cursor=LOOKBACK_CURSOR,
                              lookback=LOOKBACK, store: str | None = None) -> DataFrame:
    """Incremental sync that re-reads ``lookback`` before the cursor's time."""
    docs, cursors = _store(spark, store, "lookback-sync")
    docs.create()
    result = sync.film_sync(Catalog.read(spark, base), docs, cursors, cursor, lookback=lookback)
    return sync.with_cursor_columns(result.documents, result.cursor)


def full_document_backfill(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Every film's document upserted into the store (created if missing);
    returns the store after the job."""
    docs, cursors = _store(spark, store, "backfill")
    return sync.backfill(Catalog.read(spark, base), docs, cursors)


def ensure_document_table(spark: SparkSession, base: str, create: bool = True,
                          store: str | None = None) -> DataFrame:
    """A backfill into a missing store: created when ``create``, else the job fails."""
    docs, cursors = _store(spark, store, "ensure-table")
    return sync.backfill(Catalog.read(spark, base), docs, cursors, create=create)


def batched_catch_up_sync(spark: SparkSession, base: str, batch_size: int = sync.BATCH_SIZE,
                          store: str | None = None) -> DataFrame:
    """Catch up in rounds of ``batch_size`` films by (modified, id); one row per round."""
    docs, cursors = _store(spark, store, "catch-up")
    return sync.catch_up_sync(Catalog.read(spark, base), docs, cursors, batch_size)


def resume_sync_after_stop(spark: SparkSession, base: str, stop_after: int = 3,
                           store: str | None = None) -> DataFrame:
    """A catch-up stopped after ``stop_after`` rounds, between the last round's
    write and its cursor save, then restarted from the saved cursor; returns
    the store after the restarted run."""
    docs, cursors = _store(spark, store, "resume-sync")
    catalog = Catalog.read(spark, base)
    sync.catch_up_sync(catalog, docs, cursors, stop_after=stop_after, save_last_cursor=False)
    sync.catch_up_sync(catalog, docs, cursors)
    return docs.read()


def timestamp_cursor_loss_report(spark: SparkSession, base: str,
                                 batch_size: int = sync.BATCH_SIZE) -> DataFrame:
    """Rounds of a timestamp-only cursor that lose tied films, with counts."""
    return sync.timestamp_cursor_losses(Catalog.read(spark, base).film_work, batch_size)


def generic_entity_sync(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """The entity-agnostic sync configured for films: key id, cursor column
    modified, builder ``film_documents``; returns the store after a full sync."""
    docs, cursors = _store(spark, store, "entity-sync")
    docs.create()
    catalog = Catalog.read(spark, base)
    sync.sync_entity(catalog.film_work, lambda films: documents.film_documents(catalog, films),
                     docs, cursors, cursors.latest(), time_col="modified", key="id")
    return docs.read()


def person_search_documents(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Sync the people changed since the saved cursor (all without one) into a document
    store of their own; return the store."""
    folder = store or new_job_dir(spark, "person-documents")
    docs = DocumentStore(spark, folder, people.PERSON_DOCUMENT)
    docs.create()
    cursors = CursorLog(spark, f"{folder}/cursor")
    catalog = Catalog.read(spark, base)
    sync.sync_entity(catalog.person, lambda changed: people.person_documents(catalog, changed), docs, cursors,
                     cursors.latest())
    return docs.read()


def bulk_index_export(spark: SparkSession, base: str, index_name: str = export.DEFAULT_INDEX,
                      folder: str | None = None) -> DataFrame:
    """Every document as a bulk index action in newline-delimited JSON files."""
    out = folder or new_job_dir(spark, "bulk-export")
    return export.export_bulk_actions(documents.film_documents(Catalog.read(spark, base)), out, index_name)


def append_unkeyed_documents(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Every document appended under a fresh random id."""
    out = folder or new_job_dir(spark, "unkeyed")
    return export.append_unkeyed(documents.film_documents(Catalog.read(spark, base)), out)


# --- migration ------------------------------------------------------------------------------

def _conform_job(spark: SparkSession, base: str, target: str) -> DataFrame:
    spec = migration.LEGACY_SPECS[target]
    return migration.conform(migration.standard_source(read_table(spark, base, spec.source), spec), spec)


def conform_legacy_films(spark: SparkSession, base: str) -> DataFrame:
    """Legacy film rows in the catalog film schema, with their problems."""
    return _conform_job(spark, base, "film_work")


def conform_legacy_genres(spark: SparkSession, base: str) -> DataFrame:
    """Legacy genre rows in the catalog genre schema, with their problems."""
    return _conform_job(spark, base, "genre")


def conform_legacy_people(spark: SparkSession, base: str) -> DataFrame:
    """Legacy person rows in the catalog person schema, with their problems."""
    return _conform_job(spark, base, "person")


def conform_legacy_genre_links(spark: SparkSession, base: str) -> DataFrame:
    """Legacy film-genre links in the catalog link schema, with their problems."""
    return _conform_job(spark, base, "genre_film_work")


def conform_legacy_credits(spark: SparkSession, base: str) -> DataFrame:
    """Legacy credits in the catalog credit schema, with their problems."""
    return _conform_job(spark, base, "person_film_work")


def _plan(spark: SparkSession, base: str, targets=migration.PARENTS + migration.LINKS):
    catalog = Catalog.read(spark, base)
    return catalog, migration.plan_migration(catalog, migration.read_conformed(spark, base), targets)


def _append(rows: DataFrame, target: str, name: str) -> DataFrame:
    """Append ``rows`` to a catalog table and return them, computed once."""
    rows = materialize(rows, name)
    rows.write.mode("append").parquet(table_path(target, name))
    return rows


def insert_absent_films(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Append the legacy films that are absent to ``film_work`` under ``target``; return them."""
    absent = _plan(spark, base, ("film_work",))[1].inserted["film_work"]
    return _append(absent, target or new_job_dir(spark, "insert-films"), "film_work")


def insert_absent_credits(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Append the legacy credits that are absent, given the migrated films and people,
    to ``person_film_work`` under ``target``; return them."""
    absent = _plan(spark, base, ("person_film_work",))[1].inserted["person_film_work"]
    credits = _append(absent, target or new_job_dir(spark, "insert-credits"), "person_film_work")
    return credits.select("id", "film_work_id", "person_id", "role", "created")


def migration_rejects(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Write every legacy row the migration rejects to the quarantine under ``target``;
    return them with their reasons."""
    plan = _plan(spark, base)[1]
    migration.write_quarantine(spark, migration.read_sources(spark, base), plan, target or new_job_dir(spark, "rejects"))
    return migration.rejects(plan)


def migration_rule_report(spark: SparkSession, base: str) -> DataFrame:
    """Rating, type and role rule breaks among the rows the migration inserts."""
    return migration.rule_report(_plan(spark, base)[1])


def legacy_id_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Ids the migration meets more than once."""
    return migration.id_conflicts(Catalog.read(spark, base), migration.read_conformed(spark, base))


def migrate_legacy_catalog(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Migrate the legacy tables: append inserted rows to the catalog tables
    under ``target``, quarantine rejects; one row of counts per table."""
    out = target or new_job_dir(spark, "migration")
    _, plan = _plan(spark, base)
    migration.write_migration(spark, migration.read_sources(spark, base), plan, out)
    return migration.migration_counts(plan)


def migrate_sources(spark: SparkSession, base: str, sources: dict[str, DataFrame],
                    target: str | None = None) -> DataFrame:
    """Migrate legacy sources of any accepted shape, keyed by catalog table, into the catalog
    of ``base``: append inserted rows to the tables under ``target``, quarantine rejects.

    Returns every inserted row with its source row and the id it got.
    """
    plan = migration.plan_migration(Catalog.read(spark, base), migration.conform_sources(sources))
    migration.write_migration(spark, sources, plan, target or new_job_dir(spark, "migration"))
    return migration.inserted_rows(plan)


def verify_migration(spark: SparkSession, base: str) -> DataFrame:
    """Readable legacy rows that are missing or differ in the catalog once the migration
    has inserted its rows."""
    return migration.verify(*_plan(spark, base))


def documents_after_migration(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Migrate, then build the document of every film, old and new."""
    out = target or new_job_dir(spark, "migration")
    catalog, plan = _plan(spark, base)
    migration.write_migration(spark, migration.read_sources(spark, base), plan, out)
    appended = Catalog.read(spark, out)
    if out.rstrip("/") == base.rstrip("/"):  # the catalog was its own target
        return documents.film_documents(appended)
    merged = Catalog(**{name: catalog.table(name).unionByName(appended.table(name))
                        for name in Catalog.TABLES})
    return documents.film_documents(merged)


def full_catalog_reload(spark: SparkSession, base: str, target: str | None = None,
                        confirm: bool = False) -> DataFrame:
    """Opt-in full reload: migrate the legacy tables into empty catalog tables
    under ``target`` (overwritten); one row count per catalog table."""
    if not confirm:
        raise ValueError("a full reload discards the catalog; pass confirm=True to run it")
    out = target or new_job_dir(spark, "reload")
    plan = migration.plan_migration(migration.empty_catalog(spark), migration.read_conformed(spark, base))
    for name in Catalog.TABLES:
        plan.inserted[name].write.mode("overwrite").parquet(table_path(out, name))
    migration.rejects(plan).write.mode("overwrite").parquet(f"{out}/_quarantine")
    reloaded = Catalog.read(spark, out)
    return quality.union_all([
        reloaded.table(name).agg(F.count("*").alias("row_count"))
        .select(F.lit(name).alias("target_table"), "row_count") for name in Catalog.TABLES])


# --- search ------------------------------------------------------------------------------------

def analyze_text_terms(spark: SparkSession, base: str) -> DataFrame:
    """Film titles and descriptions as a (term, field, film, tf) table."""
    return search.term_table(Catalog.read(spark, base).film_work)


def ranked_film_search(spark: SparkSession, base: str) -> DataFrame:
    """The 10 best films by BM25 for every film query of the search log."""
    return search.ranked_film_search(read_search_queries(spark, base), Catalog.read(spark, base).film_work)


def admin_search_films(spark: SparkSession, base: str) -> DataFrame:
    """Admin film search for every film query: all terms in title, description or id."""
    return search.admin_search(read_search_queries(spark, base), "film_work",
                               Catalog.read(spark, base).film_work, ("title", "description", "id"), "film_id")


def admin_search_people(spark: SparkSession, base: str) -> DataFrame:
    """Admin person search for every person query: all terms in full name or id."""
    return search.admin_search(read_search_queries(spark, base), "person",
                               Catalog.read(spark, base).person, ("full_name", "id"), "person_id")


def admin_search_genres(spark: SparkSession, base: str) -> DataFrame:
    """Admin genre search for every genre query: all terms in name, description or id."""
    return search.admin_search(read_search_queries(spark, base), "genre",
                               Catalog.read(spark, base).genre, ("name", "description", "id"), "genre_id")


def admin_search_page(spark: SparkSession, base: str) -> DataFrame:
    """Match counts and pages of 100 for every admin film search."""
    return search.admin_search_counts(read_search_queries(spark, base), Catalog.read(spark, base).film_work,
                                      ("title", "description", "id"))


def films_by_person(spark: SparkSession, base: str) -> DataFrame:
    """Films whose name lists hold the person named by each person query."""
    return search.films_by_person(read_search_queries(spark, base), Catalog.read(spark, base))


def phrase_film_search(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Films that hold each film search's words as a phrase, from the word positions
    that the job writes under ``target``."""
    path = table_path(target or new_job_dir(spark, "phrases"), "word_positions")
    positions = phrases.word_positions(Catalog.read(spark, base).film_work)
    positions.write.parquet(path)
    return phrases.phrase_matches(read_search_queries(spark, base).where("scope = 'film_work'"),
                                  spark.read.schema(positions.schema).parquet(path))


# --- maintenance -----------------------------------------------------------------------------

def cascade_delete(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Delete the films, genres and people the edit log deletes, with their links;
    the five tables are written under ``target``; one row of counts per table."""
    out = target or new_job_dir(spark, "cascade")
    catalog = Catalog.read(spark, base)
    after = maintenance.cascade_delete(catalog, maintenance.deleted_ids(read_edits(spark, base), catalog))
    after.write(out)
    return maintenance.cascade_report(catalog, Catalog.read(spark, out))


def stale_documents_report(spark: SparkSession, base: str) -> DataFrame:
    """Documents that person renames in the edit log leave out of date."""
    catalog = Catalog.read(spark, base)
    return maintenance.stale_documents(catalog, maintenance.person_renames(read_edits(spark, base),
                                                                           catalog.person))


def merge_duplicate_genres(spark: SparkSession, base: str, target: str | None = None,
                           store: str | None = None) -> DataFrame:
    """Merge genres of the same name: write the merged ``genre`` and ``genre_film_work`` under
    ``target`` and upsert the documents of films whose links changed; return the links."""
    out = target or new_job_dir(spark, "merge-genres")
    catalog = Catalog.read(spark, base)
    merged = genres.merge_genres(catalog.genre, catalog.genre_film_work)
    merged.genre.write.parquet(table_path(out, "genre"))
    merged.genre_film_work.write.parquet(table_path(out, "genre_film_work"))
    after = catalog.replace(**{name: read_table(spark, out, name, catalog.table(name).schema)
                               for name in ("genre", "genre_film_work")})
    docs, _ = _store(spark, store, "merged-genre-documents")
    docs.create()
    changed = catalog.film_work.join(merged.changed_films, "id", "left_semi")
    docs.upsert(documents.film_documents(after, changed), "merged-genres")
    return after.genre_film_work


# --- streaming -------------------------------------------------------------------------------

def continuous_document_sync(spark: SparkSession, base: str, folder: str | None = None,
                             available_now: bool = True) -> DataFrame:
    """Stream film_work into the document store; with ``available_now`` the
    stream drains what has arrived and stops, and the store is returned.
    Without it the query keeps running, triggering every 100 seconds."""
    out = folder or new_job_dir(spark, "continuous-sync")
    store = DocumentStore(spark, out)
    query = streaming_jobs.continuous_document_sync(spark, base, store, f"{out}/_checkpoint",
                                                    available_now=available_now)
    if not available_now:
        return query
    query.awaitTermination()
    return store.read()


def stream_catalog_edits(spark: SparkSession, base: str, folder: str | None = None,
                         available_now: bool = True) -> DataFrame:
    """Take in the edit log as a stream; returns each edit's intake status."""
    out = folder or new_job_dir(spark, "edit-intake")
    query = streaming_jobs.stream_catalog_edits(spark, base, f"{out}/landing", f"{out}/quarantine",
                                                f"{out}/_checkpoint", available_now=available_now)
    if not available_now:
        return query
    query.awaitTermination()
    return streaming_jobs.edit_intake_status(spark, f"{out}/landing", f"{out}/quarantine")


def stream_search_answers(spark: SparkSession, base: str, folder: str | None = None,
                          available_now: bool = True) -> DataFrame:
    """Answer film searches arriving on the search log stream; returns the answers."""
    out = folder or new_job_dir(spark, "search-answers")
    query = streaming_jobs.stream_search_answers(spark, base, f"{out}/answers", f"{out}/_checkpoint",
                                                 available_now=available_now)
    if not available_now:
        return query
    query.awaitTermination()
    return spark.read.schema(streaming_jobs.ANSWER_SCHEMA).parquet(f"{out}/answers") \
        .select("query_id", "rank", "film_id", "score")


# --- edit log ------------------------------------------------------------------------------------

def apply_catalog_edits(spark: SparkSession, base: str, target: str | None = None, clock=None) -> DataFrame:
    """Apply the edit log in order: write the edited tables under ``target`` and
    the rejected edits with reasons to its quarantine; one outcome per edit."""
    out = target or new_job_dir(spark, "edits")
    applied = apply_edits.apply_edits(Catalog.read(spark, base), read_edits(spark, base), clock)
    applied.catalog.write(out)
    outcomes = materialize(applied.outcomes, "outcomes")
    outcomes.where(F.col("outcome") == "rejected").write.parquet(f"{out}/_quarantine")
    return outcomes.select("edit_id", "entity", "outcome")


def film_version_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of every film, stored or made by the edit log, with the time it was valid."""
    return history.film_versions(Catalog.read(spark, base).film_work, read_edits(spark, base))


def documents_after_edits(spark: SparkSession, base: str, target: str | None = None, clock=None,
                          store: str | None = None) -> DataFrame:
    """Apply the edit log, rebuild every film's document from the edited tables and
    upsert them into the document store; return the rebuilt documents."""
    out = target or new_job_dir(spark, "edits")
    apply_catalog_edits(spark, base, out, clock)
    docs, _ = _store(spark, store, "edited-documents")
    docs.create()
    return docs.batch(docs.upsert(documents.film_documents(Catalog.read(spark, out)), "edits"))


def compact_document_store(spark: SparkSession, base: str, store: str | None = None,
                           target: str | None = None) -> DataFrame:
    """Backfill a store, sync it again in catch-up rounds, then compact it: the
    latest version of every document rewritten as one batch in a new folder,
    so reads stop paying for superseded versions.  Returns the compacted store."""
    docs, cursors = _store(spark, store, "compact-source")
    catalog = Catalog.read(spark, base)
    sync.backfill(catalog, docs, cursors)
    sync.catch_up_sync(catalog, docs, CursorLog(spark, f"{docs.path}/cursor-rerun"))
    return docs.compact(target or new_job_dir(spark, "compacted")).read()
