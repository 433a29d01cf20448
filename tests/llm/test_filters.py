"""Toxicity, contamination, urls, line rules and languages on small made-up rows."""

import random
import re
import tracemalloc
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cinedex.llm import contamination, langid, linerules, textunits as tu, toxicity, urls


def test_toxicity_of_unseen_documents(spark, words):
    rng = random.Random(2)
    insults = ["blorg", "snarf", "gritch"]  # made-up insults
    texts = [" ".join(rng.choices(words[:300], k=40) + (insults[:2] if i % 4 == 0 else []))
             for i in range(400)]
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_documents(docs, toxicity.train(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    assert scores[900] == scores[901] < 0.5
    assert toxicity.score_documents(docs, toxicity.train(docs, labels.limit(0))).where("score >= 0.5").count() == 0


def test_reordered_benchmark_texts_are_found(spark, words):
    item = words[:60]
    swapped = item[30:] + item[:30]
    rows = [(1, " ".join(words[100:150] + item + words[150:200])), (2, " ".join(swapped).upper()),
            (3, " ".join(item[:30])), (4, None), (5, ""), (6, " ".join(words[200:400])), (2, " ".join(swapped))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "two words")],
                                      "item_id long, text string")
    found = contamination.find_contamination(docs, benchmark)
    assert sorted((r.doc_id, r.item_id, r.n_tiles) for r in found.collect()) == [(1, 7, 1), (2, 7, 2), (2, 7, 2)]
    kept = contamination.drop_contaminated(docs, benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6]
    assert contamination.find_contamination(docs, benchmark.limit(0)).count() == 0


def test_site_rules_come_before_mined_ones(spark):
    pages = [(i, f"https://a{i % 9}.bad.org/casino/{i}") for i in range(60)]
    pages += [(100 + i, f"https://a{i % 9}.good.org/news/{i}") for i in range(60)]
    given = [(300, "http://WWW.Example.com/en/x?q"), (301, "http://example.com/en/"), (302, "http://x.net/fr/1#a"),
             (303, None), (304, "no scheme"), (305, "http://com"), (306, "https://new.bad.org/casino/7")]
    docs = spark.createDataFrame(pages + given, "page_id long, url string")
    labels = spark.createDataFrame([(i, i < 100) for i, _ in pages], "page_id long, blocked boolean")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(docs, labels).collect()}
    assert found[300] == ("www.example.com", "/en/x", "www.example.com/en/", "allow")
    assert found[301][2:] == ("example.com/en/", "block")
    assert found[302] == ("x.net", "/fr/1", "net/fr/", "block")
    assert found[303] == found[304] == ("", "", None, "allow")
    assert found[305] == ("com", "", None, "allow")
    assert found[306][2:] == (None, "block")


def test_short_benchmark_texts_are_found_whole(spark):
    docs = spark.createDataFrame([(1, "here are Two words and two words"), (2, "two other words"), (3, "two words"),
                                  (4, None), (5, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "two words"), (8, "other"), (9, ""), (10, "a b c d")],
                                      "item_id long, text string")
    found = contamination.find_contamination(docs, benchmark).collect()
    assert sorted(tuple(r) for r in found) == [(1, 7, 1.0, 2, 1), (2, 8, 1.0, 1, 1), (3, 7, 1.0, 2, 1)]
    assert sorted(r.doc_id for r in contamination.drop_contaminated(docs, benchmark).collect()) == [4, 5]


def test_rules_equal_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(600):
        found = {t for t in "abcdefg" if rng.random() < 0.5}
        found |= {"x", "y"} if "a" in found else set()  # x and y only come together
        rows.append((sorted(found), rng.random() < (0.97 if {"b", "c", "d"} <= found or {"e", "x"} <= found else 0.3)))
    expected: list[set] = []
    for size in range(1, 10):
        for items in map(set, combinations("abcdefgxy", size)):
            held = [blocked for found, blocked in rows if items <= set(found)]
            if sum(held) >= 20 and sum(held) / len(held) >= 0.9 and not any(e <= items for e in expected):
                expected.append(items)
    labelled = spark.createDataFrame(rows, "tokens array<string>, blocked boolean")
    got = [r["items"] for r in urls.mine_rules(labelled).collect()]
    assert max(map(len, expected)) > 2
    # Of tokens that always come together, each makes a rule of its own.
    assert sorted(map(sorted, got)) == sorted(map(sorted, expected))


def test_a_small_site_is_blocked_among_many_urls(spark):
    pages = spark.range(20_000).select(F.col("id").alias("page_id"), F.when(
        F.col("id") < 25, F.format_string("https://bad.org/%d", "id")).otherwise(
        F.format_string("https://site%s.org/%d", F.translate((F.col("id") % 500).cast("string"), "0123456789",
                                                             "abcdefghij"), "id")).alias("url"))
    labels = pages.select("page_id", (F.col("page_id") < 25).alias("blocked"))
    found = urls.judge_urls(pages, labels).where("verdict = 'block'").collect()
    assert sorted(r.page_id for r in found) == list(range(25))


@pytest.mark.parametrize("url", ["https://casino.a.b.c.site.org/x", "https://site.org/a/b/c/casino/x",
                                 "https://site.org/a?page=1&cat=casino#top"])
def test_a_telling_token_counts_anywhere_in_the_url(spark, url):
    rows = [(i, url if i % 2 else url.replace("casino", "news"), i % 2 == 1) for i in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, blocked boolean")
    found = urls.judge_urls(pages.select("page_id", "url"), pages.select("page_id", "blocked")).collect()
    assert all((r.verdict == "block") == (r.page_id % 2 == 1) for r in found)


def test_many_shared_parameters_do_not_multiply(spark):
    query = "&".join(f"{chr(97 + i)}=x" for i in range(26))
    rows = [(i, f"https://site.org/{'casino' if i % 2 else 'news'}?{query}", i % 2 == 1) for i in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, blocked boolean")
    found = urls.judge_urls(pages.select("page_id", "url"), pages.select("page_id", "blocked")).collect()
    assert sum(r.verdict == "block" for r in found) == 30


def test_line_rules():
    fine = "A line of ordinary words that ends as it should.\n" + " ".join(f"w{i}" for i in range(30))
    shared = frozenset([linerules.line_key("all rights  RESERVED.".split())])
    got = linerules.clean_text(fine + "\nHome | News | Sport | Contact | About\nAll rights reserved.", shared)
    assert got["kept"] and got["cleaned"] == fine and got["n_failed_lines"] == 2
    assert not linerules.clean_text("BUY!! NOW!! CHEAP!! " + " ".join(f"W{i}!!" for i in range(20)))["kept"]
    assert linerules.clean_text(None)["base_failed"] and linerules.clean_text("")["n_words"] == 0
    twice = linerules.clean_text("a b c d e x a b c d e\na b\na b\n\n")
    assert (twice["n_repeat_words"], twice["n_dup_lines"], twice["n_words"]) == (10, 1, 15)


def plain_counts(text):
    """Word, character, symbol and repetition counts of a text, by regular expressions."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    inside = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(inside), len(words) < 10 or 100 * len(inside) > 20 * len(words))


def test_counts_equal_plain_ones(odd_documents, no_documents):
    got = linerules.clean_documents(odd_documents).collect()
    expected = [(r.doc_id, *plain_counts(r.text)) for r in odd_documents.collect()]
    assert sorted((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
                  for r in got) == sorted(expected)
    assert not any(r.kept and r.base_failed for r in got)
    assert linerules.clean_documents(no_documents).count() == 0


def test_footers_are_learned_and_copies_keep_their_lines(spark, words):
    """A made-up footer in no known language goes; lines of copies and near copies stay."""
    rng = random.Random(3)
    def body(n=8):
        return [" ".join(rng.choices(words, k=12)) + "." for _ in range(n)]
    footer, copied = ["© {} Öwik sarra, tolme", "nebbi ülk 7"], body(30)
    texts = ["\n".join(body() + footer).format(2000 + i) for i in range(60)]
    texts += ["\n".join(copied)] * 40
    texts += ["\n".join([*copied[:i], copied[i] + f" new{n}", *copied[i + 1:]]) for n, i in enumerate([*range(30)] * 2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: r for r in linerules.clean_documents(docs).collect()}
    for i, text in enumerate(texts):
        assert got[i].kept
        assert got[i].cleaned == ("\n".join(text.split("\n")[:-2]) if i < 60 else text)


def plain_tiles(doc, item, size=5):
    """Greedy string tiling by comparing every place with every other."""
    doc, item, found = list(doc), list(item), []
    while True:
        best = (size - 1, 0, 0)
        for j in range(len(item)):
            for i in range(len(doc)):
                n = 0
                while i + n < len(doc) and j + n < len(item) and doc[i + n] == item[j + n]:
                    n += 1
                best = max(best, (n, -j, -i))
        n, j, i = best[0], -best[1], -best[2]
        if n < size:
            return found
        found.append((i, j, n))
        doc[i:i + n], item[j:j + n] = [f"d{i + k}" for k in range(n)], [f"i{j + k}" for k in range(n)]


def test_tiles_equal_plain_tiling():
    rng = random.Random(7)
    for _ in range(60):
        item = rng.choices("abc" if rng.random() < 0.5 else "abcdefghijkl", k=rng.randint(5, 40))
        doc = rng.choices("abcx", k=rng.randint(0, 30))
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(item))
            doc += item[at:at + rng.randint(5, 20)] + rng.choices("xyz", k=rng.randint(0, 2))
        seeds = [tu.window_hashes(tu.word_hashes(tu.utf8(" ".join(words))), 5) for words in (doc, item)]
        assert contamination.tiles(*seeds) == plain_tiles(doc, item)


def test_equal_words_don_t_multiply():
    block = contamination.Benchmark([(1, "word " * 1000)])
    tracemalloc.start()
    assert list(block.matches("word " * 200_000, 0.75)) == [(0, 1000, 1)]
    assert tracemalloc.get_traced_memory()[1] < 200_000_000
    tracemalloc.stop()


def test_the_benchmark_is_read_in_blocks(spark, words, monkeypatch):
    monkeypatch.setattr(contamination.benchmark_blocks, "__defaults__", (200,))
    items = [" ".join(words[i * 20:i * 20 + 20]) for i in range(12)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = spark.createDataFrame([(i, f"{t} more") for i, t in enumerate(items)] + [(50, "else")], "doc_id long, text string")
    assert sorted(r.item_id for r in contamination.find_contamination(docs, benchmark).collect()) == list(range(12))
    assert [r.doc_id for r in contamination.drop_contaminated(docs, benchmark).collect()] == [50]


@pytest.fixture(scope="module")
def languages(spark):
    """Two made-up languages: one of vowel-rich words, one of consonant clusters."""
    rng = random.Random(4)

    def text(parts, n):
        return " ".join("".join(rng.choices(parts, k=3)) for _ in range(n))

    soft, hard = ["la", "mio", "ea", "nu"], ["krt", "zgo", "str", "vlk"]
    rows = [(i, text(soft if i % 2 else hard, 50), "soft" if i % 2 else "hard") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return langid.train(docs), text(soft, 40), text(hard, 60)


def test_languages_and_their_stretches(spark, languages):
    model, soft, hard = languages
    docs = spark.createDataFrame([(1, soft), (2, f"{soft} {hard}"), (3, None), (4, "12 ...")],
                                 "doc_id long, text string")
    found = {r.doc_id: r for r in langid.identify(docs, model).collect()}
    assert (found[1].lang_pred, found[1].score) == ("soft", 1.0)
    assert [tuple(s) for s in found[2].stretches] == [("soft", 40), ("hard", 60)]
    assert found[3].lang_pred == found[4].lang_pred == "und" and found[3].score == 0


def test_only_letters_count_beyond_the_first_plane(languages):
    model, soft, _ = languages
    assert model.predict("\U0001F600 \U0001F680\U0001F680") == ("und", 0.0, [])  # emoji
    assert model.predict(f"{soft} \U0001F600") == model.predict(soft)
    assert len(langid.letters("\U00010330\U00020000 \U0001F600")[0]) == 2  # Gothic, Han, emoji
