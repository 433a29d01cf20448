from pyspark.sql import functions as F

from cinedex import jobs
from cinedex.operators import maintenance
from cinedex.sources.tables import Catalog
from tests.helpers import assert_same, data_dir, duck


def test_cascade_delete_matches_reference_and_leaves_no_reference(spark, tmp_path):
    base = data_dir("odd")
    target = str(tmp_path / "after")
    assert_same(jobs.cascade_delete(spark, base, target=target), duck(base), maintenance.CASCADE_DELETE_SQL)
    before, after = Catalog.read(spark, base), Catalog.read(spark, target)
    deleted = maintenance.deleted_ids(spark.read.parquet(f"{base}/catalog_edits.parquet"), before)
    for link, refs in maintenance.LINK_REFERENCES.items():
        for col, parent in refs:
            hits = after.table(link).join(deleted[parent].withColumnRenamed("id", col), col, "left_semi")
            assert hits.count() == 0


def test_stale_documents_match_reference(spark):
    for folder in ("sf0.01", "odd"):
        base = data_dir(folder)
        assert_same(jobs.stale_documents_report(spark, base), duck(base), maintenance.STALE_DOCUMENTS_REPORT_SQL)


def test_evolved_rows_take_defaults(spark):
    # Made-up rows of the first schema version for the test.
    old = spark.createDataFrame([("f1", "A", None, None, 1.0, "movie", None, None)],
                                "id string, title string, description string, creation_date timestamp, "
                                "rating double, type string, created timestamp, modified timestamp")
    current = spark.createDataFrame([], Catalog.read(spark, data_dir("sf0.001")).film_work.schema)
    row = maintenance.evolve_film_rows(old, current).collect()[0]
    assert (row.certificate, row.file_path) == ("", None)


def test_films_of_renamed_people_are_found_once(spark):
    catalog = Catalog.read(spark, data_dir("sf0.001"))
    renames = catalog.person.limit(3).select("id", F.lit("New Name").alias("new_name"))
    stale = maintenance.stale_documents(catalog, renames)
    assert any("touched-films" in file for file in stale.inputFiles())
