from pyspark.sql import functions as F

from cinedex import jobs
from cinedex.operators import export
from cinedex.sources.docstore import DocumentStore
from tests.helpers import data_dir, spark_rows


def test_only_valid_documents_reach_the_store(spark, tmp_path):
    docs = jobs.film_search_documents(spark, data_dir("sf0.001"))
    source = export.document_json(docs)
    # Made-up faults for the test: an unknown key, and text that is no JSON object.
    sources = docs.select("id", F.when(F.col("id") < "4", F.regexp_replace(source, r"\}$", ',"rank":1}'))
                          .when(F.col("id") < "8", F.lit("not json")).otherwise(source).alias("_source"))
    store = DocumentStore(spark, str(tmp_path / "store"))
    store.create()
    refused = export.store_valid_documents(sources, store)
    assert spark_rows(store.read()) == spark_rows(docs.where("id >= '8'"))
    assert {(r.id < "4", tuple(r.unknown_keys or ())) for r in refused.collect()} == {(True, ("rank",)), (False, ())}
    assert refused.count() == docs.where("id < '8'").count()
