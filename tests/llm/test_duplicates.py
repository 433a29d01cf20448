"""Near duplicates and repeated substrings against brute force."""

import random
from collections import Counter

from pyspark.sql import functions as F

from cinedex.llm import meeting, near_duplicates, substrings, textunits


def shingles(text):
    found = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in (text or "").lower()).split(" ") if w]
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def smallest_linked(rows):
    sets = [shingles(r.text) for r in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, one in enumerate(sets):
        for b in range(a):
            if one and 100 * len(one & sets[b]) >= 75 * len(one | sets[b]):
                root[find(a)] = find(b)
    return Counter((r.doc_id, len(sets[i]), min(x.doc_id for k, x in enumerate(rows) if find(k) == find(i)))
                   for i, r in enumerate(rows))


def test_groups_equal_brute_force(odd_documents, no_documents):
    found = near_duplicates.group_documents(odd_documents).select("doc_id", "n_shingles", "component_id")
    assert Counter(map(tuple, found.collect())) == smallest_linked(odd_documents.collect())
    assert near_duplicates.group_documents(no_documents).count() == 0


def test_edits_of_one_text_around_the_threshold(spark, words):
    rng = random.Random(3)
    text = rng.choices(words, k=150)
    rows = []
    for i in range(150):  # most pairs lie just below the threshold or just above it
        edited = list(text)
        for at in rng.sample(range(150), rng.randint(2, 7)):
            edited[at] = rng.choice(words)
        rows.append((i, " ".join(edited)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = smallest_linked(docs.collect())
    assert 1 < len({group for _, _, group in expected}) < 150
    found = near_duplicates.group_documents(docs).select("doc_id", "n_shingles", "component_id")
    assert Counter(map(tuple, found.collect())) == expected


def test_large_batches_keep_shingles_with_their_sets(spark):
    near = ["a b c d e f g h", "a b c d e f g h i"]
    docs = spark.createDataFrame([(" ".join(f"w{i}" for i in range(66_000)),)], "texts string").select(
        F.explode(F.concat(F.split("texts", " "), F.array(*map(F.lit, near)))).alias("text"))
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "0")
    try:
        sets = near_duplicates.candidate_sets(near_duplicates.shared_shingles(docs, 1)).collect()
    finally:
        spark.conf.set(name, before)
    assert {r.set_key for r in sets} == {near_duplicates.set_key(textunits.shingle_set(t)) for t in near}


def test_one_document_of_each_group_stays(odd_documents):
    kept = near_duplicates.keep_one_per_group(odd_documents)
    assert kept.columns == odd_documents.columns
    rows = odd_documents.collect()
    groups = {group for _, n, group in smallest_linked(rows) if n}
    wordless = [r.doc_id for r in rows if not shingles(r.text)]
    assert sorted(r.doc_id for r in kept.collect()) == sorted([*groups, *wordless])


def without_repeats(rows, size=400):
    texts = [(r.doc_id, (r.text or "").encode()) for r in rows]
    seen = Counter(t[i:i + size] for _, t in texts for i in range(len(t) - size + 1))
    for doc, text in texts:
        kept, reach = bytearray(), 0
        for i, byte in enumerate(text):
            if i <= len(text) - size and seen[text[i:i + size]] > 1:
                reach = i + size
            if i >= reach:
                kept.append(byte)
        yield doc, len(text), bytes(kept)


def test_repeats_equal_brute_force(odd_documents, no_documents):
    small = odd_documents.where("text is null or length(text) < 6000")
    found = substrings.remove_repeats(small).select("doc_id", "n_bytes", "kept").collect()
    assert Counter((r.doc_id, r.n_bytes, bytes(r.kept)) for r in found) == Counter(without_repeats(small.collect()))
    assert substrings.remove_repeats(no_documents).count() == 0


def test_more_text_is_dealt_to_more_ranges(spark):
    docs = spark.range(100).select(F.repeat(F.lit("x"), 1000).alias("text"))
    assert meeting.hash_ranges(docs, 1000) == 100 and meeting.hash_ranges(docs.union(docs), 1000) == 200
    assert meeting.hash_ranges(docs.limit(0)) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 220)]
    links = spark.createDataFrame([*chain, *star, (5, 200), (300, 300), (141, 150), (150, 141)], "a long, b long")
    roots = {r.node: r.root for r in near_duplicates.components(links).collect()}
    assert roots == {**{i: 100 for i in range(101, 141)}, **{i: 5 for i in (7, *range(200, 220))}, 150: 141}
