"""Daily net revenue per market, kept up to date by changes instead of recounting all orders.

Two stored tables belong together: what each order adds to its day, and the
days' sums.  A delivery takes back what its orders added before and adds what
they are worth now.  Every delivery writes folders of its own, and the newest
row of an order or day counts, so rows of other days stay as they are; a
delivery that failed halfway is not committed and is simply applied again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import norm_lower, sum_revenue, utc_date, zero_if_null
from tidemark.plans.common import counted_lines
from tidemark.session import run_folder
from tidemark.sources.tables import ShopTables, read_output

AMOUNTS = ("gross", "cancelled", "returned")
SUMS_SCHEMA = "market_id int, day date, n_lines bigint, " + ", ".join(f"{a} decimal(38,4)" for a in AMOUNTS)
MEASURES = ("n_lines", *AMOUNTS)


def order_worth(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """What each order with a counted line adds to its market and day."""
    sold = counted_lines(orders, lines, ["market_id", "order_ts", "status"], ["return_flag"])
    status = norm_lower("status")
    cancelled = F.coalesce(status == "cancelled", F.lit(False))
    returned = ~cancelled & F.coalesce((status == "returned") | (F.col("return_flag") == "R"), F.lit(False))
    return (sold.groupBy("order_id", "market_id", utc_date("order_ts").alias("day"))
                .agg(F.count(F.lit(1)).alias("n_lines"), sum_revenue("revenue", "gross"),
                     zero_if_null(sum_revenue(F.when(cancelled, F.col("revenue")), "c")).alias("cancelled"),
                     zero_if_null(sum_revenue(F.when(returned, F.col("revenue")), "r")).alias("returned")))


def _committed(spark: SparkSession, target: str) -> int:
    """Number of the last delivery that was applied completely; 0 for a new table."""
    return read_output(spark, f"{target}/_applied", "delivery bigint").agg(F.max("delivery")).first()[0] or 0


def _newest(spark: SparkSession, path: str, schema: str, key: list[str], upto: int) -> DataFrame:
    """The latest applied row of each key."""
    rows = read_output(spark, path, f"{schema}, delivery bigint").filter(F.col("delivery") <= upto)
    others = [c for c in rows.columns if c not in (*key, "delivery")]
    return rows.groupBy(*key).agg(F.max_by(F.struct(*others), "delivery").alias("_now")).select(*key, "_now.*")


def net_revenue(spark: SparkSession, target: str) -> DataFrame:
    """The revenue table as the last applied delivery left it."""
    days = _newest(spark, f"{target}/days", SUMS_SCHEMA, ["market_id", "day"], _committed(spark, target))
    net = (F.col("gross") - F.col("cancelled") - F.col("returned")).cast("decimal(38,4)")
    return days.filter("n_lines > 0").select("market_id", "day", *AMOUNTS, net.alias("net"))


def apply_orders(spark: SparkSession, target: str, orders: DataFrame, lines: DataFrame,
                 withdrawn: DataFrame | None = None) -> DataFrame:
    """Apply a delivery to the revenue table at ``target`` and return the table.

    ``orders`` and ``lines`` are new orders and replacements of earlier ones,
    complete with their lines; ``withdrawn`` names orders to take out, by
    ``order_id``.  Applying a delivery again changes nothing.
    """
    last = _committed(spark, target)
    number = last + 1
    ids = orders.select("order_id").distinct()
    if withdrawn is not None:
        ids = ids.union(withdrawn.select("order_id")).distinct()
        orders = orders.join(withdrawn.select("order_id"), "order_id", "left_anti")
    zero = [F.coalesce(c, F.lit(0)).cast("bigint" if c == "n_lines" else "decimal(38,4)").alias(c) for c in MEASURES]
    # An order without counted lines is stored as well: it may have had some before.
    ids.join(order_worth(orders, lines), "order_id", "left").select(
        "order_id", "market_id", "day", *zero).write.mode("overwrite").parquet(f"{target}/orders/delivery={number}")
    schema = f"order_id bigint, {SUMS_SCHEMA}"
    now = read_output(spark, f"{target}/orders/delivery={number}", schema)
    added = now.filter("n_lines > 0").select("market_id", "day", *MEASURES)
    if last:
        earlier = _newest(spark, f"{target}/orders", schema, ["order_id"], last)
        taken = earlier.filter("n_lines > 0").join(now.select("order_id"), "order_id", "left_semi")
        added = added.union(taken.select("market_id", "day", *[(-F.col(c)).alias(c) for c in MEASURES]))
    changes = added.groupBy("market_id", "day").agg(*[F.sum(c).alias(c) for c in MEASURES]).filter(
        " or ".join(f"{c} <> 0" for c in MEASURES))
    if last:
        changes = changes.checkpoint()
        days = _newest(spark, f"{target}/days", SUMS_SCHEMA, ["market_id", "day"], last).alias("d")
        touched = days.join(changes.alias("c"), F.col("d.market_id").eqNullSafe(F.col("c.market_id"))
                            & F.col("d.day").eqNullSafe(F.col("c.day")), "left_semi")
        changes = changes.union(touched).groupBy("market_id", "day").agg(*[F.sum(c).alias(c) for c in MEASURES])
    changes.select("market_id", "day", "n_lines", *[F.col(a).cast("decimal(38,4)").alias(a) for a in AMOUNTS]) \
           .write.mode("overwrite").parquet(f"{target}/days/delivery={number}")
    spark.range(1).select(F.lit(number).cast("bigint").alias("delivery")).write.mode("append").parquet(f"{target}/_applied")
    return net_revenue(spark, target)


def net_revenue_by_changes(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Daily net revenue per market from all orders, as the first delivery of the kept table."""
    t = ShopTables(spark, base)
    return apply_orders(spark, out or run_folder(spark, "net_revenue_by_changes"), t.shop_orders, t.order_lines)
