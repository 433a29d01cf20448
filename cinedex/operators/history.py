"""The history of every film: each version with its values and the time it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinedex.operators.apply_edits import PARENT_DEFAULTS, decide_rows, prepare_edits
from cinedex.operators.edits import sets

FIELDS = ("title", "description", "rating", "type", "certificate")


def film_versions(film_work: DataFrame, edits: DataFrame) -> DataFrame:
    """One row per version of a film, from the stored rows and the applied saves of the edit log.

    A stored row is version 1 of its film and has neither edit_id nor valid_from. A version is valid until
    the film's next applied edit; a delete ends the last one, and a later save starts anew from
    the defaults. film_id is null for films inserted under a random id.
    """
    decided = decide_rows("film_work", prepare_edits(edits.where("entity = 'film_work'")), film_work)
    changes = decided.where("outcome = 'applied'").select(
        "key_id", F.col("row_id").alias("film_id"), "edit_id", "seq", F.col("seg").cast("long").alias("life"), "edited_at",
        (F.col("action") == "save").alias("is_version"),
        *[F.when(sets(f), F.struct(F.col(f).alias("value"))).alias(f) for f in FIELDS])
    stored = film_work.select(
        F.col("id").alias("key_id"), F.col("id").alias("film_id"), F.lit(0).cast("long").alias("life"),
        F.lit(True).alias("is_version"), *[F.struct(F.col(f).alias("value")).alias(f) for f in FIELDS])
    events = stored.unionByName(changes, allowMissingColumns=True)

    in_order = Window.partitionBy("key_id").orderBy(F.asc_nulls_first("seq"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    this_life = Window.partitionBy("key_id", "life").orderBy(F.asc_nulls_first("seq")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    dated = events.withColumns({
        "version": F.sum(F.col("is_version").cast("int")).over(so_far).cast("int"),
        "valid_to": F.lead("edited_at").over(in_order)})
    known = dated.withColumns({f: F.last(f, ignorenulls=True).over(this_life) for f in FIELDS})
    defaults = PARENT_DEFAULTS["film_work"]
    types = dict(film_work.dtypes)
    return known.where("is_version").select(
        "film_id", "edit_id", "version", F.col("edited_at").alias("valid_from"), "valid_to",
        *[F.when(F.col(f).isNotNull(), F.col(f"{f}.value")).otherwise(
            F.lit(defaults.get(f)).cast(types[f])).alias(f) for f in FIELDS])
