"""Learned quality on made-up good and junk texts."""

import random

from cinedex.llm import quality


def test_quality_of_unseen_documents(spark, words, no_documents):
    rng = random.Random(3)

    def text(i):
        own = rng.choices(words, k=60)
        if i % 4 == 0:  # one kind of junk each: signs, one word repeated, capitals
            own = rng.choice([[w + "###" for w in own], [w for w in own[:3] for _ in range(20)], [w.upper() + "!!" for w in own]])
        return " ".join(own)

    rows = [(i, text(i), "x") for i in range(800)]
    docs = spark.createDataFrame([*rows, (900, None, "x"), (901, "", "x"), (902, "é", "x")],
                                 "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(600)] + [(None, 1), (1, None)],
                                   "doc_id long, quality int")
    model = quality.train(docs, labels)
    scores = {r.doc_id: r.score for r in quality.score_documents(docs, model).collect()}
    right = sum((scores[i] >= 0.5) == (i % 4 > 0) for i in range(600, 800))
    assert right >= 196
    assert scores[900] == scores[901] and all(0 <= s <= 1 for s in scores.values())
    blank = quality.train(docs, labels.limit(0))
    assert {r.score for r in quality.score_documents(docs, blank).collect()} == {0.5}
    assert quality.score_documents(no_documents, model).count() == 0
