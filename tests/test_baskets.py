"""Frequent sets against a listing of every subset of every basket."""

import random
from collections import Counter
from itertools import combinations

from tidemark.plans import baskets as job
from tidemark.plans.baskets import frequent_baskets, frequent_sets


def test_random_baskets_with_a_best_seller(spark):
    rng = random.Random(11)
    baskets = [sorted({0, *rng.sample(range(1, 14), rng.randrange(0, 7))}) for _ in range(150)]
    counts = Counter(s for b in baskets for size in range(3, len(b) + 1) for s in combinations(b, size))
    want = {s: n for s, n in counts.items() if n >= 4}
    df = spark.createDataFrame([(b,) for b in baskets], "items array<bigint>")
    rows = frequent_sets(df, 4).collect()
    assert {tuple(r["product_ids"]): r["n_baskets"] for r in rows} == want
    assert len(rows) == len(want) and max(map(len, want)) > 3
    assert all(r["n_products"] == len(r["product_ids"]) and r["support"] == r["n_baskets"] / 150 for r in rows)


def test_exactly_enough_and_too_few_baskets(spark):
    df = spark.createDataFrame([([3, 1, 2],)] * 5, "items array<bigint>")
    assert [tuple(r) for r in frequent_sets(df, 5).collect()] == [([1, 2, 3], 3, 5, 1.0)]
    assert frequent_sets(df, 6).isEmpty()


def test_tasks_grow_in_number_with_the_baskets(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(job, "TASK_LINES", 100)
    monkeypatch.setattr(job, "TASK_BASKETS", 20)
    asked = []

    class Growth(job.FPGrowth):
        def fit(self, baskets):
            asked.append((baskets.rdd.getNumPartitions(), self.getNumPartitions(), baskets.count()))
            return super().fit(baskets)

    monkeypatch.setattr(job, "FPGrowth", Growth)
    # Orders 0 to 99 have four products, 100 to 199 only one; order 7 comes twice, order 1000 is unknown.
    lines = spark.range(400).selectExpr("id div 4 AS order_id", "id % 4 AS product_id").union(
        spark.range(100, 201).selectExpr("if(id = 200, 1000, id) AS order_id", "1L AS product_id"))
    lines.union(lines.filter("order_id = 3")).selectExpr(
        "order_id", "1 AS line_no", "product_id", "1 AS quantity", "CAST(2 AS decimal(12, 2)) AS unit_price",
        ).write.parquet(f"{scratch_dir}/order_lines.parquet")
    spark.range(200).union(spark.range(7, 8)).toDF("order_id").write.parquet(f"{scratch_dir}/shop_orders.parquet")
    rows = frequent_baskets(spark, scratch_dir).collect()
    assert sorted(tuple(r) for r in rows) == [
        ([0, 1, 2], 3, 100, 0.5), ([0, 1, 2, 3], 4, 100, 0.5), ([0, 1, 3], 3, 100, 0.5),
        ([0, 2, 3], 3, 100, 0.5), ([1, 2, 3], 3, 100, 0.5)]
    assert asked == [(6, 6, 100)]
