"""All stages of the corpus pipeline on small made-up tables."""

import corpus_pipeline
from pyspark.sql import functions as F


def tables(spark, folder, docs, words):
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = docs.where("doc_id is not null").select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    labels.write.parquet(f"{folder}/labels.parquet")
    benchmark = spark.createDataFrame([(1, " ".join(words[:40])), (2, None)], "item_id long, text string")
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_stages_on_odd_documents(spark, odd_documents, words, tmp_path):
    leak = odd_documents.limit(1).withColumns({"doc_id": F.lit(500).cast("long"), "text": F.lit(" ".join(words[:40]))})
    given = odd_documents.unionByName(leak).withColumn("copy", F.lit("mine"))
    folder = tables(spark, tmp_path / "odd", given, words)
    docs, seen = given, []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        seen.append(docs.count())
        if name != "source_mixing":
            assert docs.columns == given.columns
            assert set(map(str, docs.select("doc_id", "copy", "DOC", "size").collect())) <= set(
                map(str, given.select("doc_id", "copy", "DOC", "size").collect()))
    assert docs.columns == [*given.columns, "copy_2"]
    assert seen[0] == given.count() > seen[1] > seen[2] == seen[3] > 0 and seen[1] - seen[2] == 1
    assert docs.where("copy != 'mine' or copy_2 not in (1, 2)").isEmpty()
    assert corpus_pipeline.run(spark, folder).count() == docs.count()


def test_stages_without_documents(spark, no_documents, words, tmp_path):
    assert corpus_pipeline.run(spark, tables(spark, tmp_path / "none", no_documents, words)).count() == 0
