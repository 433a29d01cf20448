"""Document serialization, bulk index actions and strict document validation.

A search index takes documents as JSON with every field present: NULL
fields as ``null``, empty lists as ``[]`` and the one-NULL genre list as
``[null]``.  ``to_json`` drops NULL fields unless told otherwise, so the
option is set explicitly.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cinedex.schemas import BULK_ACTION, DOCUMENT, DOCUMENT_FIELDS, PERSON_REF_FIELDS
from cinedex.session import materialize
from cinedex.sources.docstore import DocumentStore

JSON_OPTIONS = {"ignoreNullFields": "false"}
DEFAULT_INDEX = "movies"
NESTED_OBJECT_FIELDS = ("actors", "writers")


def document_json(docs: DataFrame):
    """The whole document as JSON object text, NULL fields kept."""
    return F.to_json(F.struct(*[F.col(c) for c in DOCUMENT_FIELDS]), JSON_OPTIONS)


def bulk_actions(docs: DataFrame, index_name: str = DEFAULT_INDEX) -> DataFrame:
    """One bulk index action per document: index name, id and JSON source."""
    return docs.select(F.lit(index_name).alias("_index"), F.col("id").alias("_id"),
                       document_json(docs).alias("_source"))


def export_bulk_actions(docs: DataFrame, folder: str, index_name: str = DEFAULT_INDEX) -> DataFrame:
    """Write the actions as newline-delimited JSON files and return what they hold."""
    bulk_actions(docs, index_name).write.mode("errorifexists").json(folder)
    return docs.sparkSession.read.schema(BULK_ACTION).json(folder)


def append_unkeyed(docs: DataFrame, folder: str) -> DataFrame:
    """Append every document under a fresh random id and return the store.

    The random ids are drawn while writing and read back afterwards, so the
    returned ids are the stored ones; a rerun appends new copies.
    """
    rows = docs.select(F.expr("uuid()").alias("_id"), F.col("id"), document_json(docs).alias("_source"))
    rows.write.mode("append").parquet(folder)
    return docs.sparkSession.read.schema("_id string, id string, _source string").parquet(folder)


def unknown_keys() -> Column:
    """The keys of a document's ``_source`` JSON that the schema does not allow.

    Top-level keys are checked against the ten document fields and the keys
    of every object in ``actors`` and ``writers`` against the person object's
    two fields; each unknown key is reported once, nested ones as
    ``actors.<key>`` or ``writers.<key>``.  NULL when ``_source`` is no object.
    """
    allowed = F.array(*[F.lit(c) for c in DOCUMENT_FIELDS])
    allowed_nested = F.array(*[F.lit(c) for c in PERSON_REF_FIELDS])
    nested = F.from_json("_source", "actors array<string>, writers array<string>")
    found = [F.array_except(F.json_object_keys("_source"), allowed)]
    for field in NESTED_OBJECT_FIELDS:
        keys = F.flatten(F.transform(F.coalesce(nested[field], F.array().cast("array<string>")),
                                     lambda o: F.coalesce(F.json_object_keys(o),
                                                          F.array().cast("array<string>"))))
        found.append(F.transform(F.array_except(keys, allowed_nested),
                                 lambda k: F.concat(F.lit(field + "."), k)))
    return F.array_sort(F.array_distinct(F.concat(*found)))


def store_valid_documents(sources: DataFrame, store: DocumentStore) -> DataFrame:
    """Upsert the documents (``id``, ``_source`` JSON) that the schema allows into
    ``store``; return the refused ones with their unknown keys."""
    checked = materialize(sources.select("id", "_source", unknown_keys().alias("unknown_keys")), "checked")
    allowed = F.coalesce(F.size("unknown_keys") == 0, F.lit(False))
    store.upsert(checked.where(allowed).select(F.from_json("_source", DOCUMENT).alias("doc")).select("doc.*"),
                 "checked")
    return checked.where(~allowed).select("id", "unknown_keys")


def read_bulk_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk index actions from newline-delimited JSON files.

    Returns _id, _source, line (the whole line where it is no action, else null) and place, which
    orders the actions: by file name, then as they stand in the file.
    """
    schema = StructType([*BULK_ACTION.fields, StructField("_line", StringType())])
    lines = spark.read.schema(schema).json(folder, columnNameOfCorruptRecord="_line")
    return lines.select("_id", "_source", F.col("_line").alias("line"), F.struct(
        "_metadata.file_path", "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("row")).alias("place"))


def load_bulk_actions(spark: SparkSession, folder: str, store: DocumentStore, quarantine: str) -> DataFrame:
    """Put the documents of bulk action files into ``store``, each under its ``_id``.

    Refused are documents with keys that the schema doesn't know, documents whose values don't fit
    it and lines that are no actions. They change nothing in the store and are written below
    ``quarantine`` with their reason, and returned. Of several accepted actions with one id
    the last counts, so loading the same files again leaves the store as it is.
    """
    strict = {"columnNameOfCorruptRecord": "_unfit"}
    read = F.from_json("_source", f"{DOCUMENT.simpleString()[:-1]},_unfit:string>", strict)
    keys = unknown_keys()
    reason = (F.when(F.col("line").isNotNull() | F.col("_id").isNull() | keys.isNull(), "no_action")
              .when(F.size(keys) > 0, "unknown_keys").when(F.col("doc._unfit").isNotNull(), "wrong_type"))
    actions = materialize(read_bulk_actions(spark, folder).withColumn("doc", read).select(
        "*", keys.alias("unknown_keys"), reason.alias("reason")), "bulk-actions")
    refused = actions.where("reason is not null").select("_id", "reason", "unknown_keys", "_source", "line")
    refused.write.parquet(f"{quarantine}/load-{uuid.uuid4().hex}")
    last = actions.where("reason is null").groupBy("_id").agg(F.max_by("doc", "place").alias("doc"))
    store.upsert(last.select(*[F.col("_id").alias(c) if c == "id" else F.col(f"doc.{c}") for c in DOCUMENT_FIELDS]),
                 "bulk")
    return refused
