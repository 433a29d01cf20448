"""Declared schemas of the catalog, the legacy store, the logs and the outputs."""

from pyspark.sql.types import (ArrayType, DateType, DoubleType,
                               LongType, StringType, StructField, StructType,
                               TimestampType)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, TS, D, L = StringType(), TimestampType(), DoubleType(), LongType()

FILM_WORK = _struct(("id", S), ("title", S), ("description", S), ("creation_date", TS),
                    ("rating", D), ("type", S), ("certificate", S), ("file_path", S),
                    ("created", TS), ("modified", TS))
GENRE = _struct(("id", S), ("name", S), ("description", S), ("created", TS), ("modified", TS))
PERSON = _struct(("id", S), ("full_name", S), ("gender", S), ("created", TS), ("modified", TS))
GENRE_FILM_WORK = _struct(("id", S), ("film_work_id", S), ("genre_id", S), ("created", TS))
PERSON_FILM_WORK = _struct(("id", S), ("film_work_id", S), ("person_id", S), ("role", S),
                           ("created", TS))

CATALOG = {
    "film_work": FILM_WORK,
    "genre": GENRE,
    "person": PERSON,
    "genre_film_work": GENRE_FILM_WORK,
    "person_film_work": PERSON_FILM_WORK,
}

# First schema version of the stored rows, before certificate, file_path and
# gender were added.
FILM_WORK_V1 = _struct(("id", S), ("title", S), ("description", S), ("creation_date", TS),
                       ("rating", D), ("type", S), ("created", TS), ("modified", TS))
PERSON_V1 = _struct(("id", S), ("full_name", S), ("created", TS), ("modified", TS))

CATALOG_EDITS = _struct(
    ("edit_id", L), ("edited_at", TS), ("entity", S), ("action", S), ("row_id", S),
    ("set_fields", ArrayType(S)), ("title", S), ("description", S), ("creation_date", TS),
    ("rating", D), ("type", S), ("certificate", S), ("name", S), ("full_name", S),
    ("gender", S), ("film_work_id", S), ("genre_id", S), ("person_id", S), ("role", S))

SEARCH_QUERIES = _struct(("query_id", L), ("asked_at", TS), ("scope", S), ("query_text", S))

LEGACY = {
    "legacy_film_work": _struct(("rowid", L), ("id", S), ("title", S), ("description", S),
                                ("creation_date", S), ("rating", D), ("type", S),
                                ("created_at", S), ("updated_at", S)),
    "legacy_genre": _struct(("rowid", L), ("id", S), ("name", S), ("description", S),
                            ("created_at", S), ("updated_at", S)),
    "legacy_person": _struct(("rowid", L), ("id", S), ("full_name", S), ("created_at", S),
                             ("updated_at", S)),
    "legacy_genre_film_work": _struct(("rowid", L), ("id", S), ("film_work_id", S),
                                      ("genre_id", S), ("created_at", S)),
    "legacy_person_film_work": _struct(("rowid", L), ("id", S), ("film_work_id", S),
                                       ("person_id", S), ("role", S), ("created_at", S)),
}

PERSON_REF = StructType([StructField("person_id", S, True), StructField("person_name", S, True)])

# The search document: one nested row per film, fields in index order.
DOCUMENT = StructType([
    StructField("actors", ArrayType(PERSON_REF, True), True),
    StructField("actors_names", ArrayType(S, True), True),
    StructField("description", S, True),
    StructField("director", ArrayType(S, True), True),
    StructField("genre", ArrayType(S, True), True),
    StructField("id", S, True),
    StructField("imdb_rating", D, True),
    StructField("title", S, True),
    StructField("writers", ArrayType(PERSON_REF, True), True),
    StructField("writers_names", ArrayType(S, True), True),
])
DOCUMENT_FIELDS = [f.name for f in DOCUMENT.fields]
PERSON_REF_FIELDS = [f.name for f in PERSON_REF.fields]

# The second search document: one row per person with their films.
PERSON_DOCUMENT = _struct(("id", S), ("full_name", S), ("films", ArrayType(
    _struct(("film_id", S), ("title", S), ("roles", ArrayType(S))))))

# The public API's movie record.
API_MOVIE = StructType([
    StructField("id", S, True), StructField("title", S, True),
    StructField("description", S, True), StructField("creation_date", DateType(), True),
    StructField("rating", D, True), StructField("type", S, True),
    StructField("genres", ArrayType(S, True), True), StructField("actors", ArrayType(S, True), True),
    StructField("directors", ArrayType(S, True), True),
    StructField("writers", ArrayType(S, True), True),
])
API_MOVIE_FIELDS = [f.name for f in API_MOVIE.fields]

BULK_ACTION = _struct(("_index", S), ("_id", S), ("_source", S))

