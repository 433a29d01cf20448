import json

import pytest

from cinedex.operators import documents, export
from cinedex.sources.docstore import DocumentStore
from cinedex.sources.tables import Catalog
from tests.helpers import data_dir, spark_rows


@pytest.fixture
def store(spark, tmp_path):
    out = DocumentStore(spark, str(tmp_path / "store"))
    out.create()
    return out


def action(key, **document):
    return json.dumps({"_index": "movies", "_id": key, "_source": json.dumps({"id": key, **document})})


def test_exported_actions_load_unchanged(spark, store, tmp_path):
    docs = documents.film_documents(Catalog.read(spark, data_dir("odd")))
    export.export_bulk_actions(docs, str(tmp_path / "actions"))
    for _ in range(2):
        refused = export.load_bulk_actions(spark, str(tmp_path / "actions"), store, str(tmp_path / "refused"))
        assert refused.count() == 0
        assert spark_rows(store.read()) == spark_rows(docs)


def test_refused_actions_are_kept_apart(spark, store, tmp_path):
    actions, refused = tmp_path / "actions", tmp_path / "refused"
    actions.mkdir()
    (actions / "1.json").write_text("\n".join([
        action("a", title="old"), action("b", title="B", genre=[None], actors=[], writers=None),
        action("c", title="C", rank=1)]))
    (actions / "2.json").write_text("\n".join([
        action("a", title="first"), action("a", title="last"), action("a", title="refused", actors=[{"role": "x"}]),
        action("d", imdb_rating="high"), '{"_id": "e", "_sour', '{"_id": "f", "_source": "[1]"}', action(None, title="")]))
    for _ in range(2):
        got = export.load_bulk_actions(spark, str(actions), store, str(refused))
        found = {r.id: r for r in store.read().collect()}
        assert sorted(found) == ["a", "b"] and found["a"].title == "last"
        assert (found["b"].genre, found["b"].actors, found["b"].writers) == ([None], [], None)
        assert sorted((r._id or "", r.reason, r.unknown_keys or []) for r in got.collect()) == [
            ("", "no_action", []), ("", "no_action", []), ("a", "unknown_keys", ["actors.role"]),
            ("c", "unknown_keys", ["rank"]), ("d", "wrong_type", []), ("f", "no_action", [])]
    assert spark.read.parquet(str(refused / "*")).count() == 12
