import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, DOC string, size int"


@pytest.fixture(scope="session")
def words():
    """Made-up words, the same in every run."""
    rng = random.Random(5)
    return ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(4000)]


@pytest.fixture(scope="session")
def odd_documents(spark, words):
    """Documents with copies, near copies, shared passages, missing values and extra columns."""
    rng = random.Random(9)
    passage = " ".join(rng.choices(words, k=90))
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 300))) for _ in range(40)]
    texts += [texts[0]] * 6 + [texts[1] + " " + passage, passage + "\n" + texts[2], passage]
    for text in texts[3:9]:
        changed = text.split(" ")
        for _ in range(max(1, len(changed) // 60)):
            changed[rng.randrange(len(changed))] = "öther"
        texts.append(" ".join(changed))
    texts += [None, None, "", "", " \n\t ", "one", "one", "ab " * 900, "é" * 500, " ".join(texts[:40]) * 3]
    rows = [(i, t, "en" if i % 5 else None, f"s{i % 4}" if i % 7 else None, None, "x", i)
            for i, t in enumerate(texts)]
    rows.append(rows[0])
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
