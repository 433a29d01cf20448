"""Keeping the document store current: change detection, cursors and syncs.

Only ``film_work.modified`` is watched.  A cursor is the pair ``(modified,
id)`` of the last synced film, compared first by time and then by id as
text, so films sharing a timestamp are never skipped at a batch boundary
(a timestamp-only cursor with a row limit loses them; see
``timestamp_cursor_losses``).  Documents are written before the cursor is
saved, and the store's writes are idempotent, so a sync stopped anywhere
and restarted from its saved cursor converges to the same store.

The generic form, ``sync_entity``, takes any table, key, cursor column and
DataFrame-to-DataFrame document builder; films are one configuration of it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinedex.operators.documents import film_documents
from cinedex.plans.ranking import top_k, with_position, with_running_sums
from cinedex.sources.docstore import CursorLog, DocumentStore, utc_time
from cinedex.session import materialize
from cinedex.sources.tables import Catalog

BATCH_SIZE = 100


def after_cursor(cursor, time_col: str = "modified", key: str = "id") -> Column:
    """Rows whose ``(time_col, key)`` is greater than ``cursor``; all without one."""
    if cursor is None:
        return F.lit(True)
    modified, ident = cursor
    t, k = F.col(time_col), F.col(key)
    later = t > F.lit(modified)
    if ident is None:
        return later
    return later | ((t == F.lit(modified)) & (k > F.lit(ident)))


def changed_since(film_work: DataFrame, cursor) -> DataFrame:
    """Films whose modified time is strictly after a timestamp cursor."""
    if cursor is None:
        return film_work.select("id", "modified")
    return film_work.where(F.col("modified") > F.lit(cursor)).select("id", "modified")


def oldest_changes(film_work: DataFrame, cursor=None, k: int = BATCH_SIZE) -> DataFrame:
    """The ``k`` oldest changes after a ``(modified, id)`` cursor, ranked from 1."""
    qualifying = film_work.where(after_cursor(cursor)).select("id", "modified")
    ranked = top_k(qualifying, [F.col("modified"), F.col("id")], k)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def high_water_mark(film_work: DataFrame, cursor=None, k: int = BATCH_SIZE) -> DataFrame:
    """One row: the batch size and the cursor after it (unchanged when empty)."""
    batch = oldest_changes(film_work, cursor, k)
    last = F.max(F.struct("modified", "id"))
    old_modified, old_id = cursor if cursor is not None else (None, None)
    return batch.agg(F.count("*").alias("batch_films"), last.alias("_last")).select(
        "batch_films",
        F.coalesce(F.col("_last.modified"), F.lit(old_modified).cast("timestamp"))
        .alias("new_cursor_modified"),
        F.coalesce(F.col("_last.id"), F.lit(old_id).cast("string")).alias("new_cursor_id"))


def last_cursor(changes: DataFrame, time_col: str = "modified", key: str = "id"):
    """The largest ``(time, key)`` among ``changes`` (one row to the driver)."""
    row = changes.agg(F.max(F.struct(F.unix_micros(time_col), key)).alias("c")).collect()[0].c
    return None if row is None else (utc_time(row[0]), row[1])


@dataclass
class SyncResult:
    documents: DataFrame
    cursor: tuple | None


def sync_entity(table: DataFrame, build: Callable[[DataFrame], DataFrame], store: DocumentStore,
                cursors: CursorLog, cursor=None, time_col: str = "modified", key: str = "id",
                batch: str | None = None, lookback=None) -> SyncResult:
    """Sync the rows of ``table`` changed after ``cursor`` into ``store``.

    ``build`` turns the changed rows into documents keyed by ``key``.  The
    documents are written first and the new cursor saved afterwards, so a
    failure in between replays the batch into an idempotent store.  With
    ``lookback`` (a Python timedelta), rows modified after ``cursor - lookback``
    are re-read, catching rows that committed late with older times.
    """
    if lookback is not None and cursor is not None:
        predicate = F.col(time_col) > F.lit(cursor[0] - lookback)
    else:
        predicate = after_cursor(cursor, time_col, key)
    changed = table.where(predicate)
    new_cursor = last_cursor(changed, time_col, key)
    if new_cursor is None:
        return SyncResult(build(changed.limit(0)), cursor)
    label = store.upsert(build(changed), batch or "sync")
    cursors.save(*new_cursor)
    return SyncResult(store.batch(label), new_cursor)


def film_sync(catalog: Catalog, store: DocumentStore, cursors: CursorLog, cursor=None,
              lookback=None) -> SyncResult:
    """Sync film documents changed after ``cursor`` (all films without one)."""
    def build(films: DataFrame) -> DataFrame:
        return film_documents(catalog, films)
    return sync_entity(catalog.film_work, build, store, cursors, cursor, lookback=lookback)


def with_cursor_columns(docs: DataFrame, cursor) -> DataFrame:
    modified, ident = cursor if cursor is not None else (None, None)
    return docs.select("*", F.lit(modified).cast("timestamp").alias("new_cursor_modified"),
                       F.lit(ident).cast("string").alias("new_cursor_id"))


def backfill(catalog: Catalog, store: DocumentStore, cursors: CursorLog,
             create: bool = True) -> DataFrame:
    """Build every changed film's document (all, with no saved cursor) into the
    store, creating it with the document schema when missing; return the store.

    With ``create`` off and no store, the job fails before writing anything
    and the cursor stays unsaved.
    """
    if not store.exists():
        if not create:
            raise FileNotFoundError(f"document store {store.path} is missing and creation is off")
        store.create()
    film_sync(catalog, store, cursors, cursors.latest())
    return store.read()


# Rounds whose documents one job writes before their cursors are saved: a
# million films at 100 a round.
SLICE_ROUNDS = 10_000


# --- catch-up in rounds ----------------------------------------------------------------

def catch_up_rounds(film_work: DataFrame, cursor=None, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Assign every pending film to its round of ``batch_size`` by (modified, id).

    All rounds are computed at once from global positions instead of one
    Spark job per round; a round holds exactly the films the row-limited
    loop would take.
    """
    pending = film_work.where(after_cursor(cursor)).select("id", "modified")
    ranked = with_position(pending, [F.col("modified"), F.col("id")], "_pos")
    return ranked.select("id", "modified",
                         (F.floor((F.col("_pos") - 1) / batch_size) + 1).cast("bigint").alias("batch_no"))


def _between_rounds(report: DataFrame, first: int, last: int) -> Column:
    """Whether a film lies in the rounds ``first`` to ``last``, told by its own (modified, id)."""
    ends = {r.batch_no: F.struct(F.lit(r.micros).cast("long"), F.lit(r.id).cast("string")) for r in report.where(
        F.col("batch_no").isin(first - 1, last)).select(
        "batch_no", F.unix_micros("_last.modified").alias("micros"), "_last.id").collect()}
    place = F.struct(F.unix_micros("modified"), "id")
    return (place <= ends[last]) & (place > ends[first - 1] if first > 1 else F.lit(True))


def catch_up_sync(catalog: Catalog, store: DocumentStore, cursors: CursorLog,
                  batch_size: int = BATCH_SIZE, stop_after: int | None = None,
                  save_last_cursor: bool = True, slice_rounds: int = SLICE_ROUNDS) -> DataFrame:
    """Catch the store up in rounds of ``batch_size`` films from the saved cursor.

    Rounds are written in slices of ``slice_rounds``: one job writes a
    slice's documents, then its cursors are saved.  A run that fails starts
    again after the last finished slice.  ``stop_after`` stops after that many
    rounds; with ``save_last_cursor`` off, the stop falls between the last
    round's write and its cursor save.  Returns one row per round: batch_no,
    film_count, last_modified, last_id.
    """
    store.create()
    start = cursors.latest()
    rounds = catch_up_rounds(catalog.film_work, start, batch_size)
    if stop_after is not None:
        rounds = rounds.where(F.col("batch_no") <= stop_after)
    report = materialize(rounds.groupBy("batch_no").agg(
        F.count("*").alias("film_count"),
        F.max(F.struct("modified", "id")).alias("_last")))
    last = report.agg(F.max("batch_no")).first()[0] or 0
    pending = catalog.film_work.where(after_cursor(start) & F.col("id").isNotNull())
    for first in range(1, last + 1, slice_rounds):
        in_slice = F.col("batch_no").between(first, first + slice_rounds - 1)
        films = pending.where(_between_rounds(report, first, min(first + slice_rounds - 1, last)))
        store.upsert(film_documents(catalog, films), "catch-up")
        saved = report.where(in_slice)
        if not save_last_cursor:
            saved = saved.where(F.col("batch_no") < last)
        cursors.save_many(saved.select(F.col("batch_no").alias("round"),
                                       F.col("_last.modified").alias("cursor_modified"),
                                       F.col("_last.id").alias("cursor_id")))
    return report.select("batch_no", "film_count", F.col("_last.modified").alias("last_modified"),
                         F.col("_last.id").alias("last_id"))


# --- timestamp-only cursor audit ---------------------------------------------------------

# Tie groups per block of the round-chain computation; a block is one task.
TIE_BLOCK_GROUPS = 100_000


def timestamp_cursor_losses(film_work: DataFrame, batch_size: int = BATCH_SIZE,
                            block_groups: int = TIE_BLOCK_GROUPS) -> DataFrame:
    """Replay the timestamp-only cursor and count the films each round loses.

    A round starting after boundary b (films counted in time order) takes
    films b+1 .. b+k, k = ``batch_size``; the cursor moves to the time m of
    film b+k and the next boundary is E(b+k), the running film count at the
    end of m's tie group, so E(b+k) - (b+k) films at m are never read.

    The tie groups (one row per modified value with its running count E) are
    split into blocks of ``block_groups`` consecutive groups.  A round
    crossing into a block starts from a boundary within k films before the
    block, so each block tabulates its exit boundary for each of those few
    entries (one grouped pandas step per block); the blocks' entries are
    then chained over that small table, and a second grouped step emits the
    losing rounds of each block from its known entry.
    """
    total = film_work.count()
    groups = film_work.groupBy("modified").agg(F.count("*").alias("n"))
    ends = with_running_sums(groups, [F.col("modified")], {"end": F.col("n"), "_idx": F.lit(1)})
    ends = ends.withColumn("block", F.floor((F.col("_idx") - 1) / block_groups).cast("long")) \
        .select("block", "modified", "n", "end")
    k = batch_size
    starts = ends.groupBy("block").agg(F.min(F.col("end") - F.col("n")).alias("start"))
    # A round entering block j starts from a boundary within k films before the
    # block's start S_j.  Those group ends are found by an equi-join on k-wide
    # buckets of the running count (at most two buckets per block), whatever
    # block they belong to; the request side has two rows per block.
    wanted = starts.select("block", "start", F.explode(F.array_distinct(F.array(
        F.floor((F.col("start") - k + 1) / k), F.floor(F.col("start") / k)))).alias("bucket"))
    entries = (ends.select("modified", "n", "end", F.floor(F.col("end") / k).alias("bucket"))
               .join(F.broadcast(wanted), "bucket")
               .where((F.col("end") > F.col("start") - k) & (F.col("end") <= F.col("start")))
               .select("block", "modified", "n", "end", F.lit(False).alias("own")))
    rows = ends.withColumn("own", F.lit(True)).unionByName(entries)

    def transitions(pdf):
        import pandas as pd
        own = pdf[pdf.own].sort_values("end")
        block = int(own.block.iloc[0])
        start = int((own.end - own.n).min())
        block_end = int(own.end.max())
        ends_sorted = own.end.to_numpy()
        candidates = {int(e) for e in pdf[~pdf.own].end}
        if start < k:
            candidates.add(0)
        out = []
        for e0 in sorted(candidates):
            b, r = e0, 0
            while b < total:
                t = min(b + k, total)
                if t > block_end:
                    break
                b = int(ends_sorted[ends_sorted.searchsorted(t, "left")])
                r += 1
            out.append((block, e0, b, r))
        return pd.DataFrame(out, columns=["block", "entry", "exit", "rounds"])

    table = rows.groupBy("block").applyInPandas(
        transitions, "block long, entry long, exit long, rounds long").collect()
    chain, entry, done = {}, 0, 0
    by_block: dict[int, dict[int, tuple[int, int]]] = {}
    for row in table:
        by_block.setdefault(row.block, {})[row.entry] = (row.exit, row.rounds)
    for block in sorted(by_block):
        chain[block] = (entry, done)
        exit_, rounds = by_block[block][entry]
        entry, done = exit_, done + rounds

    def losses(pdf):
        import pandas as pd
        own = pdf[pdf.own].sort_values("end")
        block = int(own.block.iloc[0])
        block_end = int(own.end.max())
        ends_sorted = own.end.to_numpy()
        times = own.modified.to_numpy()
        b, r = chain[block]
        out = []
        while b < total:
            t = min(b + k, total)
            if t > block_end:
                break
            i = ends_sorted.searchsorted(t, "left")
            r += 1
            if ends_sorted[i] > t:
                out.append((r, times[i], int(ends_sorted[i] - t)))
            b = int(ends_sorted[i])
        return pd.DataFrame(out, columns=["batch_no", "cursor_modified", "lost_films"])

    return rows.groupBy("block").applyInPandas(
        losses, "batch_no long, cursor_modified timestamp, lost_films long")


# Reference SQL (DuckDB) of the first batch and its cursor, without a cursor.
OLDEST_CHANGES_BATCH_SQL = """
SELECT id, modified, CAST(rank AS INTEGER) AS rank FROM (
    SELECT id, modified, row_number() OVER (ORDER BY modified, id) AS rank FROM film_work)
WHERE rank <= 100
"""

SYNC_HIGH_WATER_MARK_SQL = """
WITH b AS (SELECT id, modified FROM film_work ORDER BY modified, id LIMIT 100)
SELECT count(*) AS batch_films, max(modified) AS new_cursor_modified,
    arg_max(id, (modified, id)) AS new_cursor_id FROM b
"""

FILMS_CHANGED_SINCE_SQL = "SELECT id, modified FROM film_work"
