from cinedex import jobs
from cinedex.operators import documents
from tests.helpers import assert_same, data_dir, duck, spark_rows


def test_continuous_sync_ends_with_every_document(spark, tmp_path):
    base = data_dir("odd")
    store = jobs.continuous_document_sync(spark, base, folder=str(tmp_path / "s"))
    assert_same(store, duck(base), documents.FILM_SEARCH_DOCUMENTS_SQL)
    again = jobs.continuous_document_sync(spark, base, folder=str(tmp_path / "s"))
    assert spark_rows(again) == spark_rows(store)
