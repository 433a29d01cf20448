import datetime as dt
import random

import pytest

from cinedex import jobs, schemas
from cinedex.sources.tables import Catalog
from tests.helpers import data_dir

PARENT_FIELDS = {
    "film_work": ("title", "description", "creation_date", "rating", "type", "certificate"),
    "genre": ("name", "description"),
    "person": ("full_name", "gender"),
}
LINK_FIELDS = {"genre_film_work": ("film_work_id", "genre_id"),
               "person_film_work": ("film_work_id", "person_id", "role")}
DEFAULTS = {"film_work": {"type": "movie", "certificate": ""}}


def name_ok(v):
    return v is not None and len(v) <= 255


def row_ok(entity, r):
    if entity == "film_work":
        return name_ok(r["title"]) and (r["rating"] is None or 0 <= r["rating"] <= 100) \
            and r["type"] in ("movie", "tv_show")
    if entity == "genre":
        return name_ok(r["name"])
    if entity == "person":
        return name_ok(r["full_name"]) and r["gender"] in (None, "male", "female")
    if entity == "person_film_work":
        return r["role"] in (None, "actor", "director", "writer")
    return True


def edit_ok(e):
    if e.entity not in PARENT_FIELDS and e.entity not in LINK_FIELDS:
        return False
    if e.action not in ("save", "delete"):
        return False
    if e.action == "delete":
        return e.row_id is not None
    s = set(e.set_fields or [])
    for f in ("title", "name", "full_name"):
        if f in s and not name_ok(e[f]):
            return False
    if "rating" in s and e.rating is not None and not 0 <= e.rating <= 100:
        return False
    if "type" in s and e.type not in ("movie", "tv_show"):
        return False
    if "gender" in s and e.gender not in (None, "male", "female"):
        return False
    if "role" in s and e.role not in (None, "actor", "director", "writer"):
        return False
    return not any(f in s and e[f] is None for f in ("film_work_id", "genre_id", "person_id"))


def replay(spark, base):
    """The edit log applied one edit at a time over the whole catalog."""
    cat = Catalog.read(spark, base)
    tables = {name: {r.id: r.asDict() for r in cat.table(name).collect()} for name in Catalog.TABLES}
    edits = {}
    for e in spark.read.parquet(f"{base}/catalog_edits.parquet").collect():
        edits.setdefault(e.edit_id, e)
    outcome, fresh = {}, 0
    for e in sorted(edits.values(), key=lambda e: (e.edited_at, e.edit_id)):
        if not edit_ok(e):
            outcome[e.edit_id] = "rejected"
            continue
        table = tables[e.entity]
        if e.action == "delete":
            if e.row_id not in table:
                outcome[e.edit_id] = "ignored"
                continue
            del table[e.row_id]
            outcome[e.edit_id] = "applied"
            if e.entity in PARENT_FIELDS:
                for link, fields in LINK_FIELDS.items():
                    col = "film_work_id" if e.entity == "film_work" else f"{e.entity}_id"
                    if col in fields:
                        for rid in [rid for rid, r in tables[link].items() if r[col] == e.row_id]:
                            del tables[link][rid]
            continue
        rid = e.row_id
        if rid is None:
            fresh += 1
            rid = f"new-{fresh}"
        fields = PARENT_FIELDS.get(e.entity) or LINK_FIELDS[e.entity]
        row = dict(table[rid]) if rid in table else {f: DEFAULTS.get(e.entity, {}).get(f) for f in fields}
        for f in fields:
            if f in (e.set_fields or []):
                row[f] = e[f]
        ok = row_ok(e.entity, row)
        if ok and e.entity in LINK_FIELDS:
            other = "genre_id" if e.entity == "genre_film_work" else "person_id"
            parent = "genre" if e.entity == "genre_film_work" else "person"
            ok = row["film_work_id"] in tables["film_work"] and row[other] in tables[parent]
            if ok and (e.entity == "genre_film_work" or row["role"] is not None):
                key = tuple(row[f] for f in fields)
                ok = not any(tuple(r[f] for f in fields) == key for k, r in table.items() if k != rid)
        if ok:
            table[rid] = row
            outcome[e.edit_id] = "applied"
        else:
            outcome[e.edit_id] = "rejected"
    return outcome, tables


def crowded_log(spark, seed):
    """A made-up catalog of few rows and a log whose link edits keep meeting each other."""
    rng, day = random.Random(seed), dt.datetime(2020, 1, 1)
    films, people, genres = "abcd", "pqr", "gh"
    roles = [None, "actor", "writer", "Actor"]
    tables = {
        "film_work": [(f, "t", None, None, None, "movie", "", None, day, day) for f in films[:3]],
        "genre": [(g, g, "", day, day) for g in genres],
        "person": [(p, p, None, day, day) for p in people[:2]],
        "genre_film_work": [("0", "a", "g", day), ("1", "b", "g", day), ("2", "lost", "h", day)],
        "person_film_work": [("0", "a", "p", "actor", day), ("1", "a", "p", None, day), ("2", "b", "q", "writer", day)]}
    edits = []
    for i in range(400):
        entity = rng.choice(["person_film_work"] * 6 + ["genre_film_work"] * 4 + ["film_work", "person", "genre"])
        link = entity.endswith("film_work") and entity != "film_work"
        rows = "012345" if link else {"film_work": films, "person": people, "genre": genres}[entity]
        delete = rng.random() < (0.2 if link else 0.4)
        names = {"film_work": ["title"], "person": ["full_name"], "genre": ["name"]}.get(entity) or [
            f for f in ("film_work_id", "person_id" if entity[0] == "p" else "genre_id", "role") if rng.random() < 0.7]
        edits.append({
            "edit_id": i, "edited_at": day + dt.timedelta(seconds=i // 3), "entity": entity,
            "action": "delete" if delete else "save", "row_id": rng.choice(rows) if delete or rng.random() < 0.9 else None,
            "set_fields": [] if delete else names, "title": "t", "name": "n", "full_name": "n",
            "film_work_id": rng.choice(films), "person_id": rng.choice(people), "genre_id": rng.choice(genres),
            "role": rng.choice(roles)})
    out = {name: spark.createDataFrame(rows, schemas.CATALOG[name]) for name, rows in tables.items()}
    return out | {"catalog_edits": spark.createDataFrame(edits, schemas.CATALOG_EDITS)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd", 1, 2, 3])
def test_apply_edits_matches_sequential_replay(spark, folder, tmp_path):
    base = data_dir(folder) if isinstance(folder, str) else str(tmp_path / "crowded")
    if isinstance(folder, int):
        for name, df in crowded_log(spark, folder).items():
            df.write.parquet(f"{base}/{name}.parquet")
    target = str(tmp_path / "edited")
    got = {r.edit_id: r.outcome for r in
           jobs.apply_catalog_edits(spark, base, target=target, clock=dt.datetime(2030, 1, 1)).collect()}
    expected, tables = replay(spark, base)
    assert got == expected
    edited = Catalog.read(spark, target)
    for name in Catalog.TABLES:
        fields = PARENT_FIELDS.get(name) or LINK_FIELDS[name]
        mine = sorted(repr(tuple(r[f] for f in fields)) for r in edited.table(name).collect())
        theirs = sorted(repr(tuple(r[f] for f in fields)) for r in tables[name].values())
        assert mine == theirs, name
