import pytest

from cinedex import jobs
from cinedex.operators import documents, genres
from cinedex.sources.docstore import DocumentStore
from cinedex.sources.tables import Catalog
from tests.helpers import assert_same, data_dir, duck, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merged_tables_and_documents(spark, folder, tmp_path):
    base = data_dir(folder)
    catalog = Catalog.read(spark, base)
    store = DocumentStore(spark, str(tmp_path / "store"))
    store.create()
    store.upsert(documents.film_documents(catalog), "all")
    links = jobs.merge_duplicate_genres(spark, base, str(tmp_path / "merged"), store.path)
    assert_same(links, duck(base), genres.MERGE_DUPLICATE_GENRES_SQL)

    written = catalog.replace(**{name: spark.read.parquet(str(tmp_path / "merged" / f"{name}.parquet"))
                                 for name in ("genre", "genre_film_work")})
    names = [r.name.strip().lower() for r in written.genre.collect()]
    assert len(set(names)) == len(names) < catalog.genre.count()
    assert set(spark_rows(written.genre)) < set(spark_rows(catalog.genre))
    assert spark_rows(store.read()) == spark_rows(documents.film_documents(written))

    again = genres.merge_genres(written.genre, written.genre_film_work)
    assert again.changed_films.isEmpty()
    assert spark_rows(again.genre_film_work) == spark_rows(written.genre_film_work)
    assert spark_rows(again.genre) == spark_rows(written.genre)


def test_the_earliest_genre_and_link_stay(spark):
    genre = spark.sql("""SELECT id, name, '' AS description, timestamp_seconds(at) AS created, now() AS modified
        FROM VALUES ('b', 'Drama', 2), ('a', ' drama ', 2), ('c', 'DRAMA', 3), ('d', 'Éclair', 1), ('e', 'éclair', 0),
        ('f', 'War', 9) AS t(id, name, at)""")
    links = spark.sql("""SELECT id, film_work_id, genre_id, timestamp_seconds(at) AS created
        FROM VALUES (1, 'x', 'b', 5), (2, 'x', 'c', 4), (3, 'x', 'a', 4), (4, 'y', 'unknown', 1), (5, 'z', 'd', 1),
        (6, 'v', 'f', 1) AS t(id, film_work_id, genre_id, at)""")
    merged = genres.merge_genres(genre, links)
    assert sorted(r.id for r in merged.genre.collect()) == ["a", "e", "f"]
    assert sorted((r.id, r.genre_id) for r in merged.genre_film_work.collect()) == [
        (2, "a"), (4, "unknown"), (5, "e"), (6, "f")]
    assert sorted(r.id for r in merged.changed_films.collect()) == ["x", "z"]
