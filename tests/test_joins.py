from pyspark.sql import functions as F

from cinedex.plans.joins import hot_keys, sift, split_hot_join
from cinedex.plans.ranking import with_position
from tests.helpers import spark_rows


def test_split_hot_join_equals_plain_join(spark):
    # Made-up rows for the test: key "hot" holds most rows, one key is NULL.
    left = spark.createDataFrame(
        [(i, "hot" if i % 3 else f"k{i % 7}") for i in range(300)] + [(999, None)],
        "n int, k string")
    right = spark.createDataFrame([("hot", "H"), ("k1", "one"), ("k3", "three")], "rk string, v string")
    assert hot_keys(left, "k", hot_rows=50) == ["hot"]
    for how in ("inner", "left"):
        split = split_hot_join(left, right, "k", "rk", how, hot_rows=50)
        plain = left.join(right, F.col("k") == F.col("rk"), how)
        assert spark_rows(split.select("n", "k", "v")) == spark_rows(plain.select("n", "k", "v"))


def test_sifting_keeps_all_wanted_rows_where_they_are(spark):
    rows = spark.range(100_000).select(F.col("id").cast("string").alias("k"))
    wanted = rows.where(F.col("k") % 2 == 0)
    kept = sift(rows, "k", wanted.select(F.col("k").alias("w")), 50_000)
    assert kept.where(F.col("k") % 2 == 0).count() == 50_000
    assert kept.count() < 55_000
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_positions_are_dense_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("x")).repartition(5)
    ranked = with_position(df, [F.col("x")]).collect()
    assert sorted((r.position, r.x) for r in ranked) == [(i + 1, i) for i in range(1000)]
