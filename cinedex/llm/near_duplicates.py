"""Near-duplicate documents: an exact Jaccard join of word shingle sets in metric space.

Jaccard distance is a metric, so a document compared with a pivot need only be
compared with documents at about the same distance from that pivot. Unrelated
documents all lie at distance 1 from each other, where no pivot tells them
apart; so shared shingles are found first, and only documents that share one of
their rarest shingles meet in a pivot's region.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cinedex.llm import textunits as tu
from cinedex.llm.batches import map_rows, read_table
from cinedex.llm.meeting import PACKED, compare, hash_ranges, pack
from cinedex.session import materialize

WORDS = 5
# Documents link when 100 * common shingles >= LINK * shingles of either.
LINK = 75
# Bits of a set's signature; each shingle flips one.
SIGNATURE_BITS = 1024

# One shingle that several sets hold, told for one of them.
SHARED = np.dtype([("set_key", "i8"), ("n", "i4"), ("shingle", "u8"), ("spread", "u1")])


def set_key(shingles: np.ndarray) -> int:
    """One number for a shingle set, the same for equal sets."""
    digest = hashlib.blake2b(shingles.tobytes(), digest_size=8).digest()
    return int.from_bytes(digest, "little", signed=True)


def shingle_sets(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash, n_shingles and set_key of every document."""
    def run(rows: dict[str, list]) -> dict[str, list]:
        sets = [tu.shingle_set(t, WORDS) for t in rows["text"]]
        return {"doc_id": rows["doc_id"], "text_hash": rows["text_hash"],
                "n_shingles": [len(s) for s in sets], "set_key": list(map(set_key, sets))}

    return map_rows(docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")), run, {
        "doc_id": pa.int64(), "text_hash": pa.int64(), "n_shingles": pa.int64(),
        "set_key": pa.int64()})


def _by_byte(values: np.ndarray) -> bytes:
    """All first bytes of the values, then all second ones and so on, which compresses well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _from_bytes(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def shared_shingles(docs: DataFrame, ranges: int) -> DataFrame:
    """The shingles of every set that another set has too, packed by set.

    Each batch of documents sends its shingles by hash range, one row per range;
    a range sees every holder of its shingles. ``spread`` is a coarse count of
    the holders, the same for all of them.
    """
    packed = pa.schema({"range": pa.int32(), "shingles": pa.binary(), "owners": pa.binary(),
                        "keys": pa.binary(), "sizes": pa.binary()})
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {set_key(s): s for s in (tu.shingle_set(t.as_py(), WORDS) for t in batch.column(0))}
            keys = np.fromiter(sets, np.int64, len(sets))
            sizes = np.array([len(s) for s in sets.values()], dtype=np.int64)
            values = np.concatenate([np.empty(0, np.uint64), *sets.values()])
            order = np.argsort(values)
            values, owners = values[order], np.repeat(np.arange(len(sets)), sizes)[order]
            place = ((values >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
            cuts = np.searchsorted(place, np.arange(ranges + 1))
            out: dict[str, list] = {name: [] for name in packed.names}
            for part in range(ranges):
                own = slice(cuts[part], cuts[part + 1])
                used, local = np.unique(owners[own], return_inverse=True)
                if len(used):
                    row = (part, _by_byte(values[own]), _by_byte(local.astype(np.uint32)),
                           keys[used].tobytes(), sizes[used].astype(np.int32).tobytes())
                    for name, value in zip(packed.names, row, strict=True):
                        out[name].append(value)
            yield pa.RecordBatch.from_pydict(out, schema=packed)

    def meet(table: pa.Table) -> pa.Table:
        values, keys, sizes = [], [], []
        for row in table.to_pylist():
            at = _from_bytes(row["owners"], np.uint32)
            values.append(_from_bytes(row["shingles"], np.uint64))
            keys.append(np.frombuffer(row["keys"], np.int64)[at])
            sizes.append(np.frombuffer(row["sizes"], np.int32)[at])
        value, key, size = map(np.concatenate, (values, keys, sizes))
        order = np.argsort(value)
        same = value[order[1:]] == value[order[:-1]]
        again = order[np.concatenate((same, [False])) | np.concatenate(([False], same))]
        value, key, size = value[again], key[again], size[again]
        order = np.lexsort((key, value))
        value, key, size = value[order], key[order], size[order]
        new = np.ones(len(value), dtype=bool)  # copies of a set count once
        new[1:] = (value[1:] != value[:-1]) | (key[1:] != key[:-1])
        value, key, size = value[new], key[new], size[new]
        _, at, holders = np.unique(value, return_inverse=True, return_counts=True)
        spread = np.minimum(8 * np.log2(holders), 255).astype(np.uint8)[at]
        more = holders[at] > 1
        out = np.zeros(int(more.sum()), SHARED)
        for name, column in (("set_key", key), ("n", size), ("shingle", value), ("spread", spread)):
            out[name] = column[more]
        out = out[np.argsort(out["set_key"], kind="stable")]
        return pa.Table.from_batches([pack(tu.mix(out["set_key"].astype(np.uint64)), out, ranges)])

    sent = docs.select("text").mapInArrow(send, from_arrow_schema(packed))
    return sent.groupBy("range").applyInArrow(meet, from_arrow_schema(PACKED))


def candidate_sets(shared: DataFrame) -> DataFrame:
    """Sets that may link: set_key, n, typical, bits, common (their shared shingles) and rare.

    Two sets that link share one of the first quarter of their shingles (and one
    more) in any order that is the same for all; rarest first leaves the fewest
    to meet. Shingles of one set alone come first and join nothing, so ``rare``
    is what the quarter still holds after them; sets without any can't link.
    ``typical`` is the mean ``spread`` of a set's shingles: a text that others were
    edited from has more of it than they have. ``bits`` is a signature of ``common``:
    two of them differ in no more bits than the sets do in shingles.
    """
    schema = pa.schema({"set_key": pa.int64(), "n": pa.int64(), "typical": pa.float64(),
                        "bits": pa.list_(pa.int64()), "common": pa.list_(pa.int64()),
                        "rare": pa.list_(pa.int64())})

    def gather(rows: np.ndarray) -> pa.Table:
        rows = rows[np.lexsort((rows["shingle"], rows["spread"], rows["set_key"]))]
        first = np.flatnonzero(np.diff(rows["set_key"], prepend=rows["set_key"][:1] - 1))
        out: dict[str, list] = {name: [] for name in schema.names}
        for a, b in zip(first, np.append(first[1:], len(rows))):
            n = int(rows["n"][a])
            quarter = n - -(-LINK * n // 100) + 1 - (n - int(b - a))
            if quarter > 0:
                common = rows["shingle"][a:b].astype(np.int64)
                typical = float(rows["spread"][a:b].sum(dtype=np.int64)) / n
                flips = np.bincount(common & (SIGNATURE_BITS - 1), minlength=SIGNATURE_BITS)
                bits = np.packbits((flips & 1).astype(np.uint8)).view(np.int64)
                row = (int(rows["set_key"][a]), n, typical, bits, common, common[:quarter])
                for name, value in zip(out, row, strict=True):
                    out[name].append(value)
        return pa.table(out, schema=schema)

    return compare(shared, SHARED, gather, schema)


def measure(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Distance of each (a, b), and whether they link."""
    def side(name: str) -> DataFrame:
        return sets.select(F.col("set_key").alias(name), F.col("n").alias(f"n_{name}"),
                           F.col("common").alias(f"common_{name}"))

    both = F.size(F.array_intersect("common_a", "common_b"))
    either = F.col("n_a") + F.col("n_b") - F.col("both")
    return (pairs.join(side("a"), "a").join(side("b"), "b").withColumn("both", both)
            .select("a", "b", (1 - F.col("both") / either).alias("distance"),
                    (100 * F.col("both") >= LINK * either).alias("linked")))


def components(links: DataFrame) -> DataFrame:
    """The smallest member of each linked node's component: node, root.

    Every node hangs on its smallest neighbour, then neighbours of one node hang
    on their smallest one, in turn, until all edges lead straight to the roots.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
                         ).where("u != v").distinct()
    state = None
    while True:
        # An edge leads from its larger end u to its smaller end v. Each table is named once or
        # twice a step: a plan that repeats them more often weighs on the driver.
        both = edges.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        star = both.join(low, "u").select(F.greatest("u", "v").alias("u"), F.col("m").alias("v")).where(
            "u != v").distinct()
        low = star.groupBy("u").agg(F.min("v").alias("m"))
        edges = materialize(star.join(low, "u").select(F.inline(F.array(
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v"))))).where(
            "u != v").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now


def linked_sets(sets: DataFrame) -> DataFrame:
    """Components of linking sets: node, root.

    The sets that share a rare shingle choose the most typical one as their
    pivot, which edited copies of one text link with directly; all that chose one pivot are its region, and a set at the border of
    several is in each of them. Every set is measured against its pivots. Those
    that end up outside their pivot's component go on: each region takes a new
    pivot among them, then measures them against an eighth of the region, which
    joins most of them to the rest, and at last measures what is still apart
    against the whole region. Sets whose distances from the first pivot differ by
    more than a quarter can't link, by the triangle inequality, and are left out;
    so are those with too many shingles that no other set has, or whose signatures
    differ too much.
    """
    rank = F.xxhash64("set_key", F.lit(1))
    choice = F.struct(-F.col("typical"), rank)
    differ = F.aggregate(F.zip_with("bits", "new_bits", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                         F.lit(0), lambda total, n: total + n)

    def may_link(most: Column) -> Column:
        """Whether two sets link if they have ``most`` shingles in common."""
        return 100 * most >= LINK * (F.col("n") + F.col("new_n") - most)

    meets = sets.select("set_key", "typical", F.explode("rare").alias("shingle"))
    pivots = meets.groupBy("shingle").agg(F.min_by("set_key", choice).alias("pivot"), F.count("*").alias("k"))
    region = meets.join(pivots.where("k > 1"), "shingle").select("set_key", "pivot").distinct()
    measured = materialize(measure(
        region.where("set_key != pivot").select(F.col("set_key").alias("a"), F.col("pivot").alias("b")),
        sets), "distances")
    at = measured.select(F.col("a").alias("set_key"), F.col("b").alias("pivot"), "distance")
    at = at.unionByName(at.select(F.col("pivot").alias("set_key"), "pivot", F.lit(0.0).alias("distance")
                                  ).distinct()).join(
        sets.select("set_key", "typical", "n", "bits", F.size("common").alias("shared")), "set_key")
    fields = ("set_key", "distance", "n", "bits", "shared", "root")
    links = measured.where("linked").select("a", "b")
    roots = components(links)
    for step in ("pivot", "eighth", "region"):
        root = roots.select(F.col("node").alias("set_key"), "root")
        now = at.join(root, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
        first = roots.select(F.col("node").alias("pivot"), F.col("root").alias("pivot_root"))
        apart = now.join(first, "pivot", "left").where(
            F.col("root") != F.coalesce("pivot_root", "pivot")).drop("pivot_root")
        if step == "pivot":
            apart = apart.groupBy("pivot").agg(F.min_by(F.struct(*fields), choice).alias("s")).select("pivot", "s.*")
        new = apart.select("pivot", *[F.col(c).alias(f"new_{c}") for c in fields])
        if step == "eighth":
            now = now.where(F.pmod(rank, F.lit(8)) == 0)
        pairs = now.join(new, "pivot").where(
            (F.col("root") != F.col("new_root"))
            & (F.abs(F.col("distance") - F.col("new_distance")) <= (100 - LINK) / 100 + 1e-9)
            & may_link(F.least("shared", "new_shared"))
            & may_link(F.floor((F.col("shared") + F.col("new_shared") - differ) / 2)))
        pairs = pairs.select(F.least("set_key", "new_set_key").alias("a"),
                             F.greatest("set_key", "new_set_key").alias("b")).distinct()
        found = materialize(measure(pairs, sets).where("linked").select("a", "b"), "distances")
        if not found.isEmpty():
            links = roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(found)
            roots = components(links)
    return roots


def group_documents(docs: DataFrame) -> DataFrame:
    """The group of near duplicates that every document belongs to.

    Returns one row per document: doc_id, text_hash, n_shingles, component_id (the
    smallest doc_id that links lead to, its own included) and group, one number for all
    documents of a group. Documents without words have no shingles and link with
    nothing; their group is null. Missing doc_ids count as larger than any other.
    """
    ranges = hash_ranges(docs)
    told = materialize(shingle_sets(docs), "shingle-sets")
    sets = materialize(candidate_sets(shared_shingles(docs, ranges)), "candidate-sets")
    roots = linked_sets(sets).withColumnRenamed("node", "set_key")
    grouped = told.join(roots, "set_key", "left").select(
        "doc_id", "text_hash", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("root", "set_key")).alias("group"))
    smallest = grouped.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "group", "left").select(
        "doc_id", "text_hash", "n_shingles",
        F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        "group")


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group: the one of smallest doc_id.

    Documents without words all stay. Of rows with equal doc_id and text one stays.
    """
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_hash")
    groups = group_documents(docs)
    best = groups.where("group is not null").groupBy("group").agg(F.min(order).alias("best")).select(
        F.col("best.doc_id").alias("_id"), F.col("best.text_hash").alias("_hash"))
    tagged = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("hash"))
    has_words = F.coalesce(F.col("doc.text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    kept = (tagged.where(has_words)
            .join(best, (F.col("hash") == F.col("_hash")) & F.col("doc.doc_id").eqNullSafe(F.col("_id")))
            .dropDuplicates(["hash", "_id"]))
    return kept.select("doc.*").unionByName(tagged.where(~has_words).select("doc.*"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Shingles and near-duplicate group of every document."""
    return group_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "n_shingles", "component_id")
