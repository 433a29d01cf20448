"""Migrating the legacy store into the catalog: conform, insert if absent, quarantine.

Each legacy table is conformed to its catalog table: audit columns are
renamed (``created_at`` to ``created``, ``updated_at`` to ``modified``),
absent columns take their defaults, ids and timestamps are read from text
and every row gets the sorted list of its problems.  Rows are then decided
in ``rowid`` order, parents (films, genres, people) before links:

1. a row with a conform problem is rejected;
2. a row whose id is already in the catalog, or was inserted from a smaller
   rowid, is skipped;
3. a link whose film, genre or person is in neither the catalog nor this
   run's inserted rows is rejected as ``orphan``;
4. a link whose (film, genre) pair, or non-NULL (film, person, role) triple,
   is in the catalog or was inserted from a smaller rowid is rejected as
   ``duplicate_pair``; NULL roles never collide;
5. everything else is inserted.  Existing catalog rows never change.

Steps 2 and 4 make a link's fate depend on earlier links sharing its id or
its key.  ``first_fit`` resolves that exactly and in parallel: in each round
every row that is the earliest remaining row of all its key groups is
inserted, and the later rows sharing a key with it drop out.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinedex.functions.parse import bad_text, parse_timestamp, parse_uuid
from cinedex.operators.quality import union_all
from cinedex.session import materialize, shared_dir
from cinedex.sources.docstore import path_exists
from cinedex.sources.tables import Catalog, read_table, table_path
from cinedex import schemas

PROBLEMS = ("bad_id", "bad_timestamp", "null_required", "too_long")
AUDIT_RENAMES = {"created_at": "created", "updated_at": "modified"}


@dataclass(frozen=True)
class LegacySpec:
    """How one legacy table maps onto its catalog table."""

    source: str
    target: str
    ids: tuple[str, ...]
    timestamps: tuple[str, ...]
    kept: tuple[str, ...]
    required: tuple[str, ...]
    length_limits: dict = field(default_factory=dict)
    defaults: dict = field(default_factory=dict)
    output: tuple[str, ...] = ()
    source_required: tuple[str, ...] = ()


# Conform rules of the five legacy tables.  ``required`` lists the source
# columns that must not be NULL; ``defaults`` fill columns the source lacks.
LEGACY_SPECS = {
    "film_work": LegacySpec(
        source="legacy_film_work", target="film_work", ids=("id",),
        timestamps=("creation_date", "created", "modified"),
        kept=("title", "description", "rating", "type"),
        required=("id", "title", "type", "created", "modified"),
        length_limits={"title": 255},
        defaults={"title": "", "description": "", "file_path": "", "type": "", "rating": 0.0},
        output=("rowid", "id", "title", "description", "creation_date", "rating", "type",
                "file_path", "created", "modified"),
        source_required=("rowid", "creation_date", "created_at", "updated_at")),
    "genre": LegacySpec(
        source="legacy_genre", target="genre", ids=("id",), timestamps=("created", "modified"),
        kept=("name", "description"), required=("id", "name", "created", "modified"),
        length_limits={"name": 255}, defaults={"description": ""},
        output=("rowid", "id", "name", "description", "created", "modified"),
        source_required=("rowid", "name", "created_at", "updated_at")),
    "person": LegacySpec(
        source="legacy_person", target="person", ids=("id",), timestamps=("created", "modified"),
        kept=("full_name",), required=("id", "full_name", "created", "modified"),
        length_limits={"full_name": 255},
        output=("rowid", "id", "full_name", "created", "modified"),
        source_required=("rowid", "full_name", "created_at", "updated_at")),
    "genre_film_work": LegacySpec(
        source="legacy_genre_film_work", target="genre_film_work",
        ids=("id", "film_work_id", "genre_id"), timestamps=("created",), kept=(),
        required=("id", "film_work_id", "genre_id", "created"),
        output=("rowid", "id", "film_work_id", "genre_id", "created"),
        source_required=("rowid", "film_work_id", "genre_id", "created_at")),
    "person_film_work": LegacySpec(
        source="legacy_person_film_work", target="person_film_work",
        ids=("id", "film_work_id", "person_id"), timestamps=("created",), kept=("role",),
        required=("id", "film_work_id", "person_id", "created"), defaults={"role": ""},
        output=("rowid", "id", "film_work_id", "person_id", "role", "created"),
        source_required=("rowid", "film_work_id", "person_id", "created_at")),
}
PARENTS = ("film_work", "genre", "person")
LINKS = ("genre_film_work", "person_film_work")
# The uniqueness key of each link table besides its id; NULL parts never collide.
LINK_KEYS = {"genre_film_work": ("film_work_id", "genre_id"),
             "person_film_work": ("film_work_id", "person_id", "role")}
LINK_PARENTS = {"genre_film_work": (("film_work_id", "film_work"), ("genre_id", "genre")),
                "person_film_work": (("film_work_id", "film_work"), ("person_id", "person"))}


def standard_source(raw: DataFrame, spec: LegacySpec) -> DataFrame:
    """A legacy source of any accepted shape, with the catalog's column names.

    Audit columns may have their old or their new names. A column that the source has
    keeps its values, NULL included; one that it lacks takes its default, which for
    ``id`` is a new random UUID per row. Fails on a column that is unknown, present
    under both names, or required and missing.
    """
    legacy, catalog = schemas.LEGACY[spec.source], schemas.CATALOG[spec.target]
    types = {AUDIT_RENAMES.get(f.name, f.name): f.dataType for f in legacy.fields}
    types |= {name: catalog[name].dataType for name in spec.defaults}
    present = [AUDIT_RENAMES.get(c, c) for c in raw.columns]
    unknown = [c for c in present if c not in types or present.count(c) > 1]
    missing = [c for c in spec.source_required if AUDIT_RENAMES.get(c, c) not in present]
    if unknown or missing:
        raise ValueError(f"{spec.source}: unknown or doubled columns {unknown}, missing required {missing}")
    defaults = {"id": F.expr("uuid()"), **{c: F.lit(value) for c, value in spec.defaults.items()}}
    return raw.withColumnsRenamed(AUDIT_RENAMES).select(*[
        (F.col(c) if c in present else defaults[c]).cast(dtype).alias(c) for c, dtype in types.items()])


def read_sources(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The five legacy tables as stored, keyed by their catalog table."""
    return {target: read_table(spark, base, spec.source) for target, spec in LEGACY_SPECS.items()}


def conform(raw: DataFrame, spec: LegacySpec) -> DataFrame:
    """Conformed rows of one legacy table with their sorted problem names."""
    ids = {c: parse_uuid(F.col(c)) for c in spec.ids}
    times = {c: parse_timestamp(F.col(c)) for c in spec.timestamps}
    problems = F.array_compact(F.array(
        F.when(F.exists(F.array(*[bad_text(F.col(c), e) for c, e in ids.items()]), lambda x: x),
               F.lit("bad_id")),
        F.when(F.exists(F.array(*[bad_text(F.col(c), e) for c, e in times.items()]), lambda x: x),
               F.lit("bad_timestamp")),
        F.when(F.exists(F.array(*[F.col(c).isNull() for c in spec.required]), lambda x: x),
               F.lit("null_required")),
        F.when(F.exists(F.array(*[F.coalesce(F.length(F.col(c)) > n, F.lit(False))
                                   for c, n in spec.length_limits.items()] or [F.lit(False)]),
                        lambda x: x), F.lit("too_long"))))
    out = []
    for c in spec.output:
        if c in ids:
            out.append(ids[c].alias(c))
        elif c in times:
            out.append(times[c].alias(c))
        else:
            out.append(F.col(c))
    return raw.select(*out, problems.alias("problems"))


def conform_sources(sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Legacy sources of any accepted shape conformed, keyed by their catalog table."""
    return {t: conform(standard_source(raw, LEGACY_SPECS[t]), LEGACY_SPECS[t]) for t, raw in sources.items()}


def read_conformed(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The five legacy tables conformed, keyed by their catalog table."""
    return conform_sources(read_sources(spark, base))


# --- first fit ------------------------------------------------------------------------

def first_fit(rows: DataFrame, order: str, keys: list[list[str]]) -> DataFrame:
    """Rows kept by a scan in ``order`` that keeps a row unless an earlier kept
    row shares one of its keys (a key with a NULL part constrains nothing).

    Runs in rounds: a row earliest among the remaining rows of every one of its
    key groups is kept, and remaining rows sharing a key with a kept row are
    dropped.  The result equals the sequential scan; rounds are few because
    most rows share no key.  Each round's remainder is checkpointed.
    """
    shared_dir(rows.sparkSession)
    names = [f"_k{i}" for i in range(len(keys))]
    remaining = rows.select("*", *[
        F.when(F.exists(F.array(*[F.col(c).isNull() for c in key]), lambda x: x), F.lit(None))
        .otherwise(F.to_json(F.array(*[F.col(c).cast("string") for c in key]))).alias(n)
        for key, n in zip(keys, names)])
    kept_parts = []
    while True:
        remaining = materialize(remaining)
        if remaining.isEmpty():
            break
        earliest = remaining
        for n in names:
            first = remaining.where(F.col(n).isNotNull()).groupBy(n).agg(F.min(order).alias(f"_min{n}"))
            earliest = earliest.join(first, n, "left")
        is_first = F.lit(True)
        for n in names:
            is_first = is_first & (F.col(n).isNull() | (F.col(order) == F.col(f"_min{n}")))
        chosen = earliest.where(is_first).select(*remaining.columns)
        kept_parts.append(chosen)
        left = remaining.join(chosen.select(order), order, "left_anti")
        for n in names:
            taken = chosen.where(F.col(n).isNotNull()).select(n).distinct()
            left = left.join(taken, n, "left_anti").select(*remaining.columns)
        remaining = left
    if not kept_parts:
        return rows.limit(0)
    return union_all(kept_parts).drop(*names)


# --- the migration ----------------------------------------------------------------------

@dataclass
class Migration:
    """Decisions of one migration run."""

    outcomes: DataFrame                 # target_table, source_table, rowid, status, reasons
    inserted: dict[str, DataFrame]      # target table -> rows in the catalog schema
    conformed: dict[str, DataFrame]


def _catalog_rows(target: str, rows: DataFrame) -> DataFrame:
    """Inserted rows in the catalog table's schema."""
    schema = schemas.CATALOG[target]
    extra = {"certificate": F.lit(None).cast("string"), "gender": F.lit(None).cast("string")}
    return rows.select(*[F.col(f.name).cast(f.dataType) if f.name in rows.columns
                         else extra[f.name].alias(f.name) for f in schema.fields])


def plan_migration(catalog: Catalog, conformed: dict[str, DataFrame],
                   targets: tuple[str, ...] = PARENTS + LINKS) -> Migration:
    """Decide every legacy row of ``targets`` (and the parents their links
    need): inserted, skipped or rejected with reasons."""
    needed = set(targets)
    for link in LINKS:
        if link in needed:
            needed |= {parent for _, parent in LINK_PARENTS[link]}
    outcomes, inserted, conformed = [], {}, dict(conformed)
    for target in [t for t in PARENTS + LINKS if t in needed]:
        # Written once, so that ids drawn for rows without one stay the same.
        rows = conformed[target] = materialize(conformed[target], "conformed")
        spec = LEGACY_SPECS[target]
        clean = rows.where(F.size("problems") == 0)
        existing = catalog.table(target).select(F.col("id").alias("_cid")).distinct()
        fresh = clean.join(existing, F.col("id") == F.col("_cid"), "left_anti")
        if target in PARENTS:
            firsts = fresh.groupBy("id").agg(F.min("rowid").alias("rowid"))
            kept = fresh.join(firsts, ["id", "rowid"], "left_semi")
            decided = rows.join(kept.select("rowid", F.lit(True).alias("_kept")), "rowid", "left")
            status = (F.when(F.size("problems") > 0, "rejected")
                      .when(F.col("_kept"), "inserted").otherwise("skipped"))
            reasons = F.when(F.size("problems") > 0, F.col("problems")) \
                .otherwise(F.array().cast("array<string>"))
        else:
            key = list(LINK_KEYS[target])
            flagged = fresh
            for col, parent in LINK_PARENTS[target]:
                known = (catalog.table(parent).select(F.col("id").alias("_pid"))
                         .unionByName(inserted[parent].select(F.col("id").alias("_pid"))).distinct())
                flagged = flagged.join(known.withColumnRenamed("_pid", col)
                                       .withColumn(f"_ok_{col}", F.lit(True)), col, "left")
            flagged = flagged.withColumn("_orphan", ~F.coalesce(
                F.col(f"_ok_{LINK_PARENTS[target][0][0]}") & F.col(f"_ok_{LINK_PARENTS[target][1][0]}"),
                F.lit(False)))
            catalog_keys = (catalog.table(target).select(*key).dropna().distinct()
                            .withColumn("_in_catalog", F.lit(True)))
            flagged = materialize(flagged.join(catalog_keys, key, "left"), "flagged")
            eligible = flagged.where(~F.col("_orphan") & F.col("_in_catalog").isNull()) \
                .select(*rows.columns)
            kept = materialize(first_fit(eligible, "rowid", [["id"], key]), "kept")
            kept_ids = kept.select(F.col("id").alias("_kid"), F.col("rowid").alias("_krow"))
            kept_keys = kept.select(*[F.col(c).alias(f"_kk_{c}") for c in key],
                                    F.col("rowid").alias("_kkrow")).dropna()
            id_taken = (clean.join(kept_ids, (F.col("id") == F.col("_kid")) & (F.col("_krow") < F.col("rowid")))
                        .select("rowid").distinct().withColumn("_id_taken", F.lit(True)))
            key_taken = (clean.join(kept_keys, [F.col(c) == F.col(f"_kk_{c}") for c in key]
                                    + [F.col("_kkrow") < F.col("rowid")])
                         .select("rowid").distinct().withColumn("_key_taken", F.lit(True)))
            decided = (rows.join(flagged.select("rowid", "_orphan", "_in_catalog"), "rowid", "left")
                       .join(existing.withColumnRenamed("_cid", "id").withColumn("_id_in_catalog", F.lit(True)),
                             "id", "left")
                       .join(kept.select("rowid", F.lit(True).alias("_kept")), "rowid", "left")
                       .join(id_taken, "rowid", "left").join(key_taken, "rowid", "left"))
            status = (F.when(F.size("problems") > 0, "rejected")
                      .when(F.col("_kept"), "inserted")
                      .when(F.col("_id_in_catalog") | F.col("_id_taken"), "skipped")
                      .otherwise("rejected"))
            reasons = (F.when(F.size("problems") > 0, F.col("problems"))
                       .when(F.col("_kept") | F.col("_id_in_catalog") | F.col("_id_taken"),
                             F.array().cast("array<string>"))
                       .when(F.col("_orphan"), F.array(F.lit("orphan")))
                       .otherwise(F.array(F.lit("duplicate_pair"))))
        decided = decided.select(F.lit(target).alias("target_table"), F.lit(spec.source).alias("source_table"),
                                 "rowid", status.alias("status"), reasons.alias("reasons"))
        decided = materialize(decided, "decided")
        outcomes.append(decided)
        inserted[target] = materialize(_catalog_rows(
            target, rows.join(decided.where(F.col("status") == "inserted").select("rowid"), "rowid", "left_semi")))
    return Migration(union_all(outcomes), inserted, conformed)


def migration_counts(migration: Migration) -> DataFrame:
    """Read, inserted, skipped and rejected rows per target table."""
    return migration.outcomes.groupBy("target_table").agg(
        F.count("*").alias("read_rows"),
        F.count_if(F.col("status") == "inserted").alias("inserted_rows"),
        F.count_if(F.col("status") == "skipped").alias("skipped_rows"),
        F.count_if(F.col("status") == "rejected").alias("rejected_rows"))


def rejects(migration: Migration) -> DataFrame:
    """Every rejected legacy row with its reasons."""
    return migration.outcomes.where(F.col("status") == "rejected").select("source_table", "rowid", "reasons")


def inserted_rows(migration: Migration) -> DataFrame:
    """Every inserted row by its source row: target_table, rowid, id, description, file_path, created.

    Tables without a description or file path have NULL there.
    """
    inserted = migration.outcomes.where(F.col("status") == "inserted")
    return union_all([
        rows.join(inserted.where(F.col("target_table") == target).select("rowid"), "rowid", "left_semi").select(
            F.lit(target).alias("target_table"), "rowid", "id",
            *[(F.col(c) if c in rows.columns else F.lit(None).cast("string")).alias(c)
              for c in ("description", "file_path")], "created")
        for target, rows in migration.conformed.items()])


def write_migration(spark: SparkSession, sources: dict[str, DataFrame], migration: Migration, target: str) -> None:
    """Append inserted rows to the catalog tables under ``target`` and rejected
    ones to its quarantine."""
    for name in Catalog.TABLES:
        migration.inserted[name].write.mode("append").parquet(table_path(target, name))
    write_quarantine(spark, sources, migration, target)


def write_quarantine(spark: SparkSession, sources: dict[str, DataFrame], migration: Migration, target: str) -> None:
    """Add the rejected rows, with reasons and their original source values, to the
    quarantine under ``target``; rows that it already holds are not added again."""
    quarantine = []
    for name, raw in sources.items():
        spec = LEGACY_SPECS[name]
        source = F.to_json(F.struct(*[F.col(c) for c in raw.columns]), {"ignoreNullFields": "false"})
        quarantine.append(
            rejects(migration).where(F.col("source_table") == spec.source)
            .join(raw.select("rowid", source.alias("source_values")), "rowid"))
    rows, path = union_all(quarantine), f"{target.rstrip('/')}/_quarantine"
    if path_exists(spark, path):
        held = spark.read.schema(rows.schema).parquet(path)
        rows = rows.join(held, ["source_table", "rowid", "source_values"], "left_anti").select(*rows.columns)
    rows.write.mode("append").parquet(path)


def rule_report(migration: Migration) -> DataFrame:
    """Rule breaks the migration only reports, among the rows it inserts."""
    from cinedex.operators.quality import bad_role, bad_type, rating_out_of_range
    films = migration.inserted["film_work"]
    credits = migration.inserted["person_film_work"]
    film_counts = films.agg(F.count_if(rating_out_of_range()).alias("rating_range"),
                            F.count_if(bad_type()).alias("type_choice"))
    role_counts = credits.agg(F.count_if(bad_role()).alias("role_choice"))
    def rule(df, name, table):
        return df.select(F.lit(name).alias("rule"), F.lit(table).alias("target_table"),
                         F.col(name).alias("row_count"))
    return union_all([rule(film_counts, "rating_range", "film_work"),
                      rule(film_counts, "type_choice", "film_work"),
                      rule(role_counts, "role_choice", "person_film_work")])


def id_conflicts(catalog: Catalog, conformed: dict[str, DataFrame]) -> DataFrame:
    """Ids met more than once: repeated among clean rows or already in the catalog."""
    frames = []
    for target, rows in conformed.items():
        spec = LEGACY_SPECS[target]
        clean = rows.where(F.size("problems") == 0)
        per_id = clean.groupBy("id").agg(F.count("*").alias("legacy_rows"), F.min("rowid").alias("_first"))
        existing = catalog.table(target).select(F.col("id"), F.lit(True).alias("_in")).distinct()
        joined = per_id.join(existing, "id", "left").withColumn("in_catalog", F.coalesce("_in", F.lit(False)))
        frames.append(joined.where((F.col("legacy_rows") > 1) | F.col("in_catalog")).select(
            F.lit(spec.source).alias("source_table"), "id", "legacy_rows", "in_catalog",
            F.when(~F.col("in_catalog"), F.col("_first")).alias("kept_rowid")))
    return union_all(frames)


def _time_text(column: str) -> Column:
    return F.date_format(column, "yyyy-MM-dd HH:mm:ss.SSSSSS")


def verify(catalog: Catalog, migration: Migration) -> DataFrame:
    """Readable legacy rows that the migrated catalog lacks or holds otherwise.

    ``catalog`` is the catalog before the migration. Every legacy row without
    problems is compared with the catalog row of its id, in the columns that the
    legacy table has. Returns source_table, rowid, id, fields (the sorted names of
    differing columns; none when the row is missing) and both created times.
    """
    frames = []
    for target, spec in LEGACY_SPECS.items():
        names = sorted({*spec.ids, *spec.timestamps, *spec.kept} - {"id"})
        clean = migration.conformed[target].where(F.size("problems") == 0)
        held = catalog.table(target).unionByName(migration.inserted[target]).select(
            F.col("id").alias("_id"), F.struct(*names).alias("held"))
        differing = F.array_compact(F.array(*[
            F.when(~F.col(c).eqNullSafe(F.col(f"held.{c}")), F.lit(c)) for c in names]))
        fields = F.when(F.col("_id").isNotNull(), differing).otherwise(F.array().cast("array<string>"))
        compared = clean.join(held, F.col("id") == F.col("_id"), "left").withColumn("fields", fields)
        frames.append(compared.where(F.col("_id").isNull() | (F.size("fields") > 0)).select(
            F.lit(spec.source).alias("source_table"), "rowid", "id", "fields",
            _time_text("created").alias("legacy_created"), _time_text("held.created").alias("catalog_created")))
    return union_all(frames)


def empty_catalog(spark: SparkSession) -> Catalog:
    return Catalog(**{name: spark.createDataFrame([], schemas.CATALOG[name]) for name in Catalog.TABLES})
