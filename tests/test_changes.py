"""Tables kept by changes: deliveries of orders, and a stream that fails while it writes."""

import os

from pyspark.sql import functions as F

from tests.compare import assert_same
from tidemark.plans import revenue
from tidemark.sources.tables import ShopTables


def files_below(folder):
    return {os.path.join(root, name): os.stat(os.path.join(root, name)).st_mtime_ns
            for root, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def test_revenue_follows_corrected_and_withdrawn_orders(spark, sf0001, scratch_dir):
    t = ShopTables(spark, sf0001)
    # Made-up changes: some orders cost more, move to another day or are cancelled, some go, some are new.
    part = F.pmod("order_id", F.lit(10))
    first = t.shop_orders.filter(part != 0)
    changed = t.shop_orders.filter(part.isin(0, 1, 2, 3)).withColumns({
        "order_ts": F.when(part == 1, F.col("order_ts") - F.expr("interval 3 days")).otherwise(F.col("order_ts")),
        "status": F.when(part == 2, F.lit(" Cancelled ")).otherwise(F.col("status"))})
    lines = t.order_lines.withColumn("quantity", F.when(part == 3, F.col("quantity") - 1).otherwise(F.col("quantity")))
    gone = t.shop_orders.filter(part == 4).select("order_id")
    target = f"{scratch_dir}/kept"
    revenue.apply_orders(spark, target, first, t.order_lines)
    before = files_below(target)
    kept = revenue.apply_orders(spark, target, changed, lines.join(changed.select("order_id").distinct(), "order_id"), gone)
    after = files_below(target)
    assert before.items() <= after.items()  # stored rows are never rewritten

    now = first.filter(~part.isin(1, 2, 3, 4)).unionByName(changed)
    whole = revenue.apply_orders(spark, f"{scratch_dir}/whole", now, lines)
    assert whole.count() > 50 and whole.exceptAll(kept).count() == 0 and kept.exceptAll(whole).count() == 0
    again = revenue.apply_orders(spark, target, changed, lines.join(changed.select("order_id").distinct(), "order_id"), gone)
    assert again.exceptAll(whole).count() == 0 and whole.exceptAll(again).count() == 0
    # A day that a delivery does not touch has no row in it.
    last = spark.read.parquet(f"{target}/days/delivery=3")
    assert last.count() == 0
