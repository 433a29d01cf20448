"""Spelling variants against comparing every pair of words."""

import random
from collections import Counter

from cinedex.llm import spelling


def one_change_apart(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i:] == b[i + 1:] or (len(a) == len(b) and a[i + 1:] == b[i + 1:])


def plain_variants(texts):
    words = Counter(w for t in texts if t for w in t.split(" "))
    words = {w: n for w, n in words.items() if n >= 2 and len(w) >= 7}
    found = {}
    for word, n in words.items():
        near = [(-words[o], o) for o in words if one_change_apart(word, o)]
        best = min(near, default=(0, None))
        found[word] = (n, len(near), *((best[1], -best[0]) if -best[0] >= 10 * n else (None, None)))
    rows = set()
    for word, (n, near, form, form_n) in found.items():
        root = word
        while found[root][2]:
            root = found[root][2]
        rows.add((word, form, root, n, near, form_n))
    return rows


def test_variants_equal_comparing_all_pairs(spark):
    rng = random.Random(6)
    alphabet, made = "abcdeéÀ", set()
    while len(made) < 60:
        made.add("".join(rng.choices(["an", "ba", "é", "dd", "eca", "ÀB".replace("B", "b"), "c"], k=5)))
    words = Counter()
    for word in sorted(made):
        n = rng.choice([1, 2, 400])
        words[word] += n
        for _ in range(12):  # changed once, and some of those once more
            at, letter = rng.randrange(len(word)), rng.choice(alphabet)
            changed = rng.choice([word[:at] + word[at + 1:], word[:at] + letter + word[at:],
                                  word[:at] + letter + word[at + 1:]])
            words[changed] += rng.choice([1, 2, 3, 30])
            word = changed if rng.random() < 0.3 else word
    texts = [" ".join([w] * n) for w, n in words.items()] + [None, "", "short words", "aaaaaaaa aaaaaaaa aaaaaaa aaaaaaa"]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(3)
    got = [tuple(r) for r in spelling.group_variants(docs).collect()]
    expected = plain_variants(texts)
    assert len(got) == len(expected) and set(got) == expected
    assert sum(r[4] for r in got) > 300 and any(r[2] not in (r[0], r[1]) for r in got)


def test_only_ascii_capitals_are_lowered(spark, no_documents):
    docs = spark.createDataFrame([("BONJOURÀ,bonjourÀ bonjourà-bonjourà 1bonjourà",)], "text string")
    assert {(r.word, r.n) for r in spelling.group_variants(docs).collect()} == {("bonjourÀ", 2), ("bonjourà", 3)}
    assert spelling.group_variants(no_documents).count() == 0
