"""Products that are bought together in larger sets."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.common import orders_by_id
from tidemark.sources.tables import ShopTables

# A basket takes up to a tree node for each two of its products, far more than its row,
# so tasks are sized by these counts and not by bytes.
TASK_LINES = 100_000
TASK_BASKETS = 6_000


def frequent_sets(baskets: DataFrame, min_baskets: int, min_products: int = 3) -> DataFrame:
    """Sets of products that at least ``min_baskets`` rows of ``baskets`` (array ``items``) contain.

    FP-growth forms no candidate sets: each task grows the sets that end in
    its own products, and the best-sellers come first in every basket, so they
    add the shortest branches.  Baskets with fewer products than a set only
    count for the support.
    """
    n = baskets.count()
    large = baskets.filter(F.size("items") >= min_products)
    n_large = large.count()
    if n_large < min_baskets:
        return baskets.sparkSession.createDataFrame(
            [], "product_ids array<bigint>, n_products int, n_baskets bigint, support double")
    tasks = 1 + n_large // TASK_BASKETS
    # Half a basket less, so that rounding never asks for one more than min_baskets.
    model = FPGrowth(minSupport=(min_baskets - 0.5) / n_large, numPartitions=tasks).fit(large)
    return model.freqItemsets.filter(F.size("items") >= min_products).select(
        F.array_sort("items").alias("product_ids"), F.size("items").alias("n_products"),
        F.col("freq").alias("n_baskets"), (F.col("freq") / F.lit(float(n))).alias("support"))


def frequent_baskets(spark: SparkSession, base: str, min_baskets: int = 5) -> DataFrame:
    """Sets of three or more products in at least ``min_baskets`` orders, with their support."""
    t = ShopTables(spark, base)
    sold = t.order_lines.filter((F.col("quantity") > 0) & F.col("unit_price").isNotNull())
    tasks = 1 + t.order_lines.count() // TASK_LINES
    baskets = (sold.select("order_id", "product_id").repartition(tasks, "order_id")
                   .join(orders_by_id(t.shop_orders.repartition(tasks, "order_id")), "order_id")
                   .groupBy("order_id").agg(F.collect_set("product_id").alias("items")))
    return frequent_sets(baskets.select("items").checkpoint(), min_baskets)
