import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from cinedex import jobs
from cinedex.functions import parse
from cinedex.operators import migration
from cinedex.sources.tables import Catalog
from tests.helpers import data_dir, spark_rows

UUID = re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")
STAMP = re.compile(r"(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?)?(?:Z|\+00)?")


def py_uuid(text):
    return text.lower() if text is not None and UUID.fullmatch(text) and text.isascii() else None


def py_stamp(text):
    if text is None:
        return None
    m = STAMP.fullmatch(text)
    if not m or not text.isascii():
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                           int((frac or "").ljust(6, "0") or 0))
    except ValueError:
        return None


def py_conform(row, spec):
    out, problems = {}, set()
    src = dict(row.asDict())
    src["created"] = src.pop("created_at", None)
    if "updated_at" in src:
        src["modified"] = src.pop("updated_at")
    for c in spec.ids:
        out[c] = py_uuid(src[c])
        if src[c] is not None and out[c] is None:
            problems.add("bad_id")
    for c in spec.timestamps:
        out[c] = py_stamp(src[c])
        if src[c] is not None and out[c] is None:
            problems.add("bad_timestamp")
    if any(src[c] is None for c in spec.required):
        problems.add("null_required")
    if any(src[c] is not None and len(src[c]) > n for c, n in spec.length_limits.items()):
        problems.add("too_long")
    for c in spec.output:
        if c not in out:
            out[c] = src.get(c, spec.defaults.get(c))
    return out, sorted(problems)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("target", list(migration.LEGACY_SPECS))
def test_conform_matches_rules(spark, folder, target):
    base = data_dir(folder)
    spec = migration.LEGACY_SPECS[target]
    raw = spark.read.parquet(f"{base}/{spec.source}.parquet").collect()
    got = {r.rowid: r for r in jobs._conform_job(spark, base, target).collect()}
    assert len(got) == len(raw)
    for row in raw:
        expected, problems = py_conform(row, spec)
        g = got[row.rowid]
        assert list(g.problems) == problems, (row, g)
        for c in spec.output:
            assert g[c] == expected[c], (c, row, g)


def replay(catalog, conformed):
    """The migration rules applied one row at a time in rowid order."""
    ids = {t: {r.id for r in catalog.table(t).select("id").collect()} for t in Catalog.TABLES}
    keys = {t: {tuple(r) for r in catalog.table(t).select(*migration.LINK_KEYS[t]).collect()}
            for t in migration.LINKS}
    outcome = {}
    for target in migration.PARENTS + migration.LINKS:
        rows = sorted(conformed[target].collect(), key=lambda r: r.rowid)
        for r in rows:
            if r.problems:
                outcome[(target, r.rowid)] = ("rejected", list(r.problems))
            elif r.id in ids[target]:
                outcome[(target, r.rowid)] = ("skipped", [])
            elif target in migration.LINKS and any(
                    r[col] not in ids[parent] for col, parent in migration.LINK_PARENTS[target]):
                outcome[(target, r.rowid)] = ("rejected", ["orphan"])
            elif target in migration.LINKS and None not in (k := tuple(r[c] for c in migration.LINK_KEYS[target])) \
                    and k in keys[target]:
                outcome[(target, r.rowid)] = ("rejected", ["duplicate_pair"])
            else:
                outcome[(target, r.rowid)] = ("inserted", [])
                ids[target].add(r.id)
                if target in migration.LINKS:
                    keys[target].add(tuple(r[c] for c in migration.LINK_KEYS[target]))
    return outcome


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_migration_decisions_match_sequential_replay(spark, folder):
    base = data_dir(folder)
    catalog = Catalog.read(spark, base)
    conformed = migration.read_conformed(spark, base)
    plan = migration.plan_migration(catalog, conformed)
    got = {(r.target_table, r.rowid): (r.status, list(r.reasons)) for r in plan.outcomes.collect()}
    expected = replay(catalog, conformed)
    assert got == expected


def test_counts_add_up_and_rerun_inserts_nothing(spark, tmp_path):
    base = data_dir("odd")
    target = str(tmp_path / "catalog")
    counts = jobs.migrate_legacy_catalog(spark, base, target=target).collect()
    for r in counts:
        assert r.read_rows == r.inserted_rows + r.skipped_rows + r.rejected_rows
    merged = Catalog(**{n: Catalog.read(spark, base).table(n).unionByName(Catalog.read(spark, target).table(n))
                        for n in Catalog.TABLES})
    again = migration.plan_migration(merged, migration.read_conformed(spark, base))
    assert again.outcomes.where(F.col("status") == "inserted").count() == 0
    quarantine = spark.read.parquet(f"{target}/_quarantine")
    assert quarantine.count() == sum(r.rejected_rows for r in counts)
    jobs.migrate_legacy_catalog(spark, base, target=target)
    assert spark.read.parquet(f"{target}/_quarantine").count() == quarantine.count()


def test_rejects_are_written_with_their_source_values(spark, tmp_path):
    base, target = data_dir("odd"), str(tmp_path / "r")
    returned = spark_rows(jobs.migration_rejects(spark, base, target=target))
    written = spark.read.parquet(f"{target}/_quarantine")
    assert returned and spark_rows(written.select("source_table", "rowid", "reasons")) == returned
    assert written.where(F.get_json_object("source_values", "$.rowid") == F.col("rowid")).count() == len(returned)


def test_reload_keeps_first_clean_row_per_id(spark, tmp_path):
    base = data_dir("sf0.01")
    counts = {r.target_table: r.row_count
              for r in jobs.full_catalog_reload(spark, base, target=str(tmp_path / "r"), confirm=True).collect()}
    films = jobs.conform_legacy_films(spark, base).where(F.size("problems") == 0)
    assert counts["film_work"] == films.select("id").distinct().count()
    with pytest.raises(ValueError):
        jobs.full_catalog_reload(spark, base)


def test_absent_films_and_credits_reach_their_tables(spark, tmp_path):
    base, target = data_dir("sf0.001"), str(tmp_path / "t")
    for job, name in ((jobs.insert_absent_films, "film_work"),
                      (jobs.insert_absent_credits, "person_film_work")):
        returned = {r.id for r in job(spark, base, target=target).collect()}
        assert returned == {r.id for r in spark.read.parquet(f"{target}/{name}.parquet").collect()}


def test_ids_and_times_ending_in_a_newline_are_refused(spark):
    text = "0b105f87-e0a5-45dc-8ce7-f8632088f390"  # made up for the test
    row = spark.createDataFrame([(text + "\n", "2020-01-01\n", text)], "a string, b string, c string")
    got = row.select(parse.parse_uuid(F.col("a")), parse.parse_timestamp(F.col("b")),
                     parse.parse_uuid(F.col("c"))).first()
    assert tuple(got) == (None, None, text)


def test_verification_names_missing_and_differing_rows(spark):
    base = data_dir("odd")
    catalog = Catalog.read(spark, base)
    plan = migration.plan_migration(catalog, migration.read_conformed(spark, base))
    expected = set()
    for target, rows in plan.conformed.items():
        held = {r.id: r for r in catalog.table(target).unionByName(plan.inserted[target]).collect()}
        source = migration.LEGACY_SPECS[target].source
        legacy = set(spark.read.parquet(f"{base}/{source}.parquet").columns)
        names = [migration.AUDIT_RENAMES.get(c, c) for c in legacy - {"rowid", "id"}]
        for row in rows.where("size(problems) = 0").collect():
            other = held.get(row.id)
            fields = tuple(sorted(c for c in names if other and row[c] != other[c]))
            if not other or fields:
                expected.add((source, row.rowid, row.id, fields, other is None))
    found = migration.verify(catalog, plan)
    assert {(r.source_table, r.rowid, r.id, tuple(r.fields), r.catalog_created is None) for r in found.collect()} == expected
    assert expected and found.where("length(legacy_created) != 26").count() == 0
    kept = plan.outcomes.where("status = 'inserted'").select("source_table", "rowid")
    assert found.join(kept, ["source_table", "rowid"]).count() == 0


def test_sources_of_other_shapes_migrate_like_the_usual_ones(spark, tmp_path):
    base, target = data_dir("odd"), str(tmp_path / "catalog")
    sources = migration.read_sources(spark, base)
    usual = {(r.target_table, r.rowid): r for r in jobs.migrate_sources(spark, base, sources).collect()}
    sources["film_work"] = sources["film_work"].withColumnsRenamed(migration.AUDIT_RENAMES).withColumn(
        "file_path", F.when(F.col("rowid") % 2 == 0, "films/a"))
    sources["genre"] = sources["genre"].drop("description")
    for link in migration.LINKS:
        sources[link] = sources[link].drop("id")
    got = {(r.target_table, r.rowid): r for r in jobs.migrate_sources(spark, base, sources, target=target).collect()}
    for name in migration.PARENTS:
        assert {k for k in got if k[0] == name} == {k for k in usual if k[0] == name}
    for (name, rowid), row in got.items():
        if name == "film_work":
            assert row.file_path == (None if rowid % 2 else "films/a")
        else:
            assert row.file_path is None and row.description == ("" if name == "genre" else None)
    # Without ids no link is skipped: the first clean one of each key stays.
    catalog, conformed = Catalog.read(spark, base), migration.conform_sources(sources)
    parents = {n: {r.id for r in catalog.table(n).collect()} | {r.id for k, r in got.items() if k[0] == n}
               for n in migration.PARENTS}
    for link in migration.LINKS:
        key = migration.LINK_KEYS[link]
        taken, expected = {tuple(r[c] for c in key) for r in catalog.table(link).collect()}, set()
        for row in sorted(conformed[link].where("size(problems) = 0").collect(), key=lambda r: r.rowid):
            values = tuple(row[c] for c in key)
            if all(row[c] in parents[p] for c, p in migration.LINK_PARENTS[link]) and (None in values or values not in taken):
                taken.add(values)
                expected.add(row.rowid)
        ids = {rowid: r.id for (name, rowid), r in got.items() if name == link}
        assert set(ids) == expected and len(set(ids.values())) == len(ids)
        assert {r.id for r in Catalog.read(spark, target).table(link).collect()} == set(ids.values())
    assert spark.read.parquet(f"{target}/_quarantine").where("source_table = 'legacy_film_work'").count() > 0


def test_unknown_doubled_and_missing_columns_are_refused(spark):
    spec, films = migration.LEGACY_SPECS["film_work"], migration.read_sources(spark, data_dir("odd"))["film_work"]
    for wrong in (films.withColumn("studio", F.lit("")), films.withColumn("created", F.col("created_at")),
                  films.drop("updated_at")):
        with pytest.raises(ValueError):
            migration.standard_source(wrong, spec)
