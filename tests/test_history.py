import pytest

from cinedex import jobs
from cinedex.operators.history import FIELDS
from tests.helpers import data_dir, normalize
from tests.test_apply_edits import edit_ok, row_ok

DEFAULTS = {"title": None, "description": None, "rating": None, "type": "movie", "certificate": ""}


def replayed_versions(spark, base):
    """The film edits applied one at a time, noting each version as it begins and ends."""
    films, versions, counts = {}, [], {}
    for r in spark.read.parquet(f"{base}/film_work.parquet").collect():
        films[r.id] = {f: r[f] for f in FIELDS}
        versions.append({"film_id": r.id, "edit_id": None, "version": 1, "valid_from": None, "valid_to": None,
                         **films[r.id]})
        counts[r.id] = 1
    standing = {v["film_id"]: v for v in versions}
    edits = {e.edit_id: e for e in spark.read.parquet(f"{base}/catalog_edits.parquet").where(
        "entity = 'film_work'").collect()}
    for e in sorted(edits.values(), key=lambda e: (e.edited_at, e.edit_id)):
        film = e.row_id or f"new-{e.edit_id}"
        if not edit_ok(e) or (e.action == "delete" and film not in films):
            continue
        if e.action == "save":
            row = {**films.get(film, DEFAULTS), **{f: e[f] for f in FIELDS if f in e.set_fields}}
            if not row_ok("film_work", row):
                continue
        if film in standing:
            standing.pop(film)["valid_to"] = e.edited_at
        if e.action == "delete":
            del films[film]
            continue
        films[film], counts[film] = row, counts.get(film, 0) + 1
        standing[film] = {"film_id": e.row_id, "edit_id": e.edit_id, "version": counts[film],
                          "valid_from": e.edited_at, "valid_to": None, **row}
        versions.append(standing[film])
    return versions


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_versions_equal_a_replay(spark, folder):
    base = data_dir(folder)
    got = jobs.film_version_history(spark, base)
    expected = replayed_versions(spark, base)
    assert normalize(got.collect(), got.columns) == normalize([tuple(v[c] for c in got.columns) for v in expected],
                                                              got.columns)
    assert any(v["version"] > 2 for v in expected) and any(v["film_id"] is None for v in expected)


def test_a_film_saved_again_after_its_delete_starts_anew(spark, tmp_path):
    columns = "edit_id long, edited_at timestamp, entity string, action string, row_id string, set_fields array<string>, "
    empty = spark.read.parquet(f"{data_dir('sf0.001')}/catalog_edits.parquet").limit(0)
    edits = spark.createDataFrame([
        (i, None, "film_work", action, "f", fields, title, rating) for i, action, fields, title, rating in [
            (1, "save", ["title", "rating"], "First", 5.0), (2, "save", ["title"], "Second", None),
            (3, "delete", [], None, None), (4, "save", ["rating"], None, 7.0), (5, "save", ["title"], "Third", None),
            (6, "save", ["rating"], None, None)]], columns + "title string, rating double").selectExpr(
        "*", "timestamp_seconds(edit_id) AS at").drop("edited_at").withColumnRenamed("at", "edited_at")
    base = str(tmp_path)
    empty.unionByName(edits, allowMissingColumns=True).write.parquet(f"{base}/catalog_edits.parquet")
    for name in ("film_work", "genre", "person", "genre_film_work", "person_film_work"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").limit(0).write.parquet(f"{base}/{name}.parquet")
    rows = jobs.film_version_history(spark, base).orderBy("version").collect()
    ends = [r.valid_to and r.valid_to.second for r in rows]
    assert [(r.edit_id, r.version, r.title, r.rating, r.type) for r in rows] == [
        (1, 1, "First", 5.0, "movie"), (2, 2, "Second", 5.0, "movie"), (5, 3, "Third", None, "movie"),
        (6, 4, "Third", None, "movie")]
    assert ends == [2, 3, 6, None]
