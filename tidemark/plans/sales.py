"""Sales reports over orders, order lines, products, markets and shoppers.

Every report first reduces the lines to one row per order (or per product,
or per shopper and month) right after the join with the orders.  That join
is the only shuffle of the full line table; everything after it moves small,
pre-aggregated rows, and hot keys (a best-selling product, a bulk-buying
account) are absorbed by map-side partial aggregation instead of landing
in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import (REVENUE_TYPE, month_start, norm_lower, safe_ratio,
                                        seconds_between, sum_revenue, utc_date, week_start,
                                        zero_if_null)
from tidemark.operators.quantiles import nearest_rank
from tidemark.operators.ranking import top_k, top_k_global
from tidemark.plans.common import (clean_events, counted_lines, current_shoppers,
                                   orders_by_id, small_dimension)
from tidemark.sources.tables import ShopTables

SEGMENTS = ("consumer", "smb", "enterprise", "student", "staff")


def _markets(t: ShopTables) -> DataFrame:
    return small_dimension(t.markets)


def _per_order(t: ShopTables, order_cols) -> DataFrame:
    """Counted revenue and line count per order, with order attributes."""
    lines = counted_lines(t.shop_orders, t.order_lines, order_cols)
    return lines.groupBy("order_id", *order_cols).agg(
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("n_lines"))


def revenue_by_region_year(spark: SparkSession, base: str) -> DataFrame:
    """Revenue and number of orders per region and calendar year of the order."""
    t = ShopTables(spark, base)
    orders = _per_order(t, ["market_id", "order_ts"])
    regions = _markets(t).select("market_id", "region_name")
    return (orders.join(regions, "market_id", "left")
                  .groupBy("region_name", F.year("order_ts").alias("order_year"))
                  .agg(F.count(F.lit(1)).alias("n_orders"), sum_revenue()))


def revenue_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Revenue and orders per market, per region and overall, with a level column."""
    t = ShopTables(spark, base)
    per_market = (_per_order(t, ["market_id"])
                  .groupBy("market_id")
                  .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("revenue").alias("revenue")))
    m = _markets(t).select("market_id", "region_name", "market_name")
    x = per_market.join(m, "market_id", "left")
    g = (x.groupingSets([["region_name", "market_id", "market_name"], ["region_name"], []],
                        "region_name", "market_id", "market_name")
          .agg(F.sum("n_orders").alias("n_orders"), sum_revenue(),
               F.grouping_id("region_name", "market_id", "market_name").alias("_gid")))
    level = (F.when(F.col("_gid") == 0, "market")
              .when(F.col("_gid") == 3, "region").otherwise("all"))
    return g.select(level.alias("level"), "region_name", "market_id", "market_name",
                    F.col("n_orders").cast("bigint").alias("n_orders"), "revenue")


def top_products_per_brand(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """The k highest-revenue products of each brand (ties to the lower product_id)."""
    t = ShopTables(spark, base)
    per_product = (counted_lines(t.shop_orders, t.order_lines)
                   .groupBy("product_id").agg(sum_revenue()))
    x = per_product.join(t.products.select("product_id", "brand"), "product_id")
    ranked = top_k(x, ["brand"], [F.col("revenue").desc(), F.col("product_id")], k)
    return ranked.select("brand", "rank", "product_id", "revenue")


def _shopper_month_revenue(t: ShopTables) -> DataFrame:
    """Counted revenue per (shopper_id, order month); shopper_id null for guests."""
    orders = _per_order(t, ["shopper_id", "order_ts"])
    return (orders.groupBy("shopper_id", month_start("order_ts").alias("month"))
                  .agg(F.sum("revenue").alias("revenue")))


def monthly_revenue_trend(spark: SparkSession, base: str) -> DataFrame:
    """Monthly revenue per current shopper segment, zero-filled, with change and trailing 3 months."""
    t = ShopTables(spark, base)
    cur = current_shoppers(t.shoppers).select("shopper_id", F.col("segment").alias("_seg"))
    x = _shopper_month_revenue(t).join(cur, "shopper_id", "left")
    segment = (F.when(F.col("shopper_id").isNull(), "guest")
                .when(F.col("_seg").isNull(), "unknown").otherwise(F.col("_seg")))
    monthly = x.groupBy(segment.alias("segment"), "month").agg(sum_revenue())
    span = monthly.groupBy("segment").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = span.select("segment", F.explode(F.sequence("lo", "hi", F.expr("interval 1 month")))
                         .alias("month"))
    filled = (months.join(monthly, ["segment", "month"], "left")
                    .withColumn("revenue", zero_if_null(F.col("revenue"))))
    w = Window.partitionBy("segment").orderBy("month")
    return filled.select(
        "segment", "month", "revenue",
        (F.col("revenue") - F.lag("revenue").over(w)).cast(REVENUE_TYPE).alias("change"),
        F.sum("revenue").over(w.rowsBetween(-2, 0)).cast(REVENUE_TYPE).alias("trailing_3m"))


def shopper_rfm(spark: SparkSession, base: str,
                as_of: dt.datetime = dt.datetime(2025, 4, 1)) -> DataFrame:
    """Recency (days), frequency and money spent per shopper as of ``as_of`` (UTC)."""
    t = ShopTables(spark, base)
    cutoff = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    orders = (orders_by_id(t.shop_orders, ["shopper_id", "order_ts", "total_amount"])
              .filter(F.col("shopper_id").isNotNull() & (F.col("order_ts") < cutoff)))
    per_shopper = orders.groupBy("shopper_id").agg(
        F.max("order_ts").alias("_last"), F.count(F.lit(1)).alias("n_orders"),
        F.sum("total_amount").alias("_spent"))
    ids = t.shoppers.select("shopper_id").distinct()
    x = ids.join(per_shopper, "shopper_id", "left")
    return x.select(
        "shopper_id",
        F.datediff(F.to_date(cutoff), F.to_date("_last")).alias("days_since_last"),
        F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders"),
        F.coalesce("_spent", F.lit(0)).cast("decimal(22,2)").alias("total_spent"))


def lapsed_shoppers(spark: SparkSession, base: str, year: int = 2024) -> DataFrame:
    """Shoppers with an order in ``year - 1`` and none in ``year``."""
    t = ShopTables(spark, base)
    y = F.year("order_ts")
    # Fixed bounds reach the Parquet scan, which a filter on year() would not.
    since, until = (F.lit(f"{n}-01-01").cast("timestamp") for n in (year - 1, year + 1))
    x = (t.shop_orders.select("shopper_id", "order_ts")
                      .filter(F.col("shopper_id").isNotNull()
                              & (F.col("order_ts") >= since) & (F.col("order_ts") < until))
                      .groupBy("shopper_id")
                      .agg(F.max(y).alias("_last_year")))
    return x.filter(F.col("_last_year") == year - 1).select("shopper_id")


def revenue_by_market_month(spark: SparkSession, base: str) -> DataFrame:
    """Revenue, orders and lines per market and calendar month."""
    t = ShopTables(spark, base)
    orders = _per_order(t, ["market_id", "order_ts"])
    agg = (orders.groupBy("market_id", month_start("order_ts").alias("month"))
                 .agg(F.count(F.lit(1)).alias("n_orders"),
                      F.sum("n_lines").cast("bigint").alias("n_lines"), sum_revenue()))
    codes = _markets(t).select("market_id", "market_code")
    return agg.join(codes, "market_id", "left").select(
        "market_id", "market_code", "month", "n_orders", "n_lines", "revenue")


def category_channel_cube(spark: SparkSession, base: str) -> DataFrame:
    """Revenue by product category × sales channel with subtotals and a grand total."""
    t = ShopTables(spark, base)
    lines = counted_lines(t.shop_orders, t.order_lines, ["channel"])
    per = lines.groupBy("product_id", "channel").agg(F.sum("revenue").alias("revenue"))
    cats = t.products.select("product_id", "category")
    x = per.join(cats, "product_id", "left").select(
        F.coalesce("category", F.lit("unknown")).alias("category"),
        F.coalesce("channel", F.lit("unknown")).alias("channel"), "revenue")
    cube = x.cube("category", "channel").agg(
        sum_revenue(), F.grouping_id("category", "channel").alias("level"))
    return cube.select("category", "channel", F.col("level").cast("int"), "revenue")


def brand_monthly_share(spark: SparkSession, base: str) -> DataFrame:
    """Each brand's revenue and share of the month's revenue over all brands."""
    t = ShopTables(spark, base)
    lines = counted_lines(t.shop_orders, t.order_lines, ["order_ts"])
    per = (lines.groupBy(month_start("order_ts").alias("month"), "product_id")
                .agg(F.sum("revenue").alias("revenue")))
    x = per.join(t.products.select("product_id", "brand"), "product_id")
    monthly = x.groupBy("month", "brand").agg(sum_revenue())
    total = F.sum("revenue").over(Window.partitionBy("month"))
    return monthly.select("month", "brand", "revenue",
                          safe_ratio(F.col("revenue"), total).alias("share"))


def _per_shopper(t: ShopTables, order_cols=("shopper_id",)) -> DataFrame:
    """Orders with a counted line and counted revenue per (non-guest) shopper.

    ``order_cols`` can name the same order columns another branch of the
    query reads, so both branches share one orders shuffle.
    """
    orders = _per_order(t, list(order_cols))
    return (orders.filter(F.col("shopper_id").isNotNull())
                  .groupBy("shopper_id")
                  .agg(F.count(F.lit(1)).alias("n_orders"), sum_revenue()))


def top_shoppers_by_spend(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The k shoppers with the highest counted revenue (ties to the lower shopper_id)."""
    t = ShopTables(spark, base)
    ranked = top_k_global(_per_shopper(t), [F.col("revenue").desc(), F.col("shopper_id")], k)
    return ranked.select(F.col("rank").cast("int"), "shopper_id", "n_orders", "revenue")


def shopper_lifetime_value(spark: SparkSession, base: str) -> DataFrame:
    """First and last order, orders, revenue and average order value per shopper."""
    t = ShopTables(spark, base)
    orders = orders_by_id(t.shop_orders, ["shopper_id", "order_ts"]).filter(
        F.col("shopper_id").isNotNull())
    activity = orders.groupBy("shopper_id").agg(
        F.min("order_ts").alias("first_order_ts"), F.max("order_ts").alias("last_order_ts"),
        F.count(F.lit(1)).alias("n_orders"))
    spend = _per_shopper(t, ("shopper_id", "order_ts")).select(
        "shopper_id", F.col("n_orders").alias("_sold"), "revenue")
    ids = t.shoppers.select("shopper_id").distinct()
    x = ids.join(activity, "shopper_id", "left").join(spend, "shopper_id", "left")
    return x.select(
        "shopper_id", "first_order_ts", "last_order_ts",
        F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders"),
        zero_if_null(F.col("revenue")).alias("revenue"),
        safe_ratio(F.col("revenue"), F.col("_sold")).alias("avg_order_value"))


def _first_orders(t: ShopTables) -> DataFrame:
    """Each shopper's first order (earliest order_ts, ties to the lower order_id)."""
    orders = orders_by_id(t.shop_orders, ["shopper_id", "order_ts"]).filter(
        F.col("shopper_id").isNotNull())
    first_ts = orders.groupBy("shopper_id").agg(F.min("order_ts").alias("order_ts"))
    return (orders.join(first_ts, ["shopper_id", "order_ts"], "left_semi")
                  .groupBy("shopper_id", "order_ts")
                  .agg(F.min("order_id").alias("order_id")))


def repeat_purchase_rate(spark: SparkSession, base: str, days: int = 90) -> DataFrame:
    """Per first-order month: new shoppers and how many ordered again within ``days``."""
    t = ShopTables(spark, base)
    orders = orders_by_id(t.shop_orders, ["shopper_id", "order_ts"]).filter(
        F.col("shopper_id").isNotNull())
    # A shopper's two earliest order times decide.  Each task keeps two rows a
    # shopper before the shuffle, so a bulk buyer's orders never meet.
    times = top_k(orders.select("shopper_id", "order_ts").distinct(), ["shopper_id"], [F.col("order_ts")], 2)
    second = F.max(F.when(F.col("rank") == 2, F.col("order_ts")))
    x = times.groupBy("shopper_id").agg(F.min("order_ts").alias("_first"), second.alias("_second"))
    in_time = F.col("_second") <= F.col("_first") + F.expr(f"interval {days * 24} hours")
    x = x.withColumn("_repeat", F.when(in_time, 1))
    agg = x.groupBy(month_start("_first").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("n_new"), F.count("_repeat").alias("n_repeat"))
    return agg.withColumn("rate", safe_ratio(F.col("n_repeat"), F.col("n_new")))


def _month_index(d) -> F.Column:
    return F.year(d) * 12 + F.month(d)


def monthly_order_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """Active buyers per first-order month and calendar months elapsed since."""
    t = ShopTables(spark, base)
    active = (orders_by_id(t.shop_orders, ["shopper_id", "order_ts"])
              .filter(F.col("shopper_id").isNotNull())
              .select("shopper_id", month_start("order_ts").alias("month"))
              .distinct())
    cohort = active.groupBy("shopper_id").agg(F.min("month").alias("cohort_month"))
    size = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    x = active.join(cohort, "shopper_id")
    agg = x.groupBy("cohort_month",
                    (_month_index("month") - _month_index("cohort_month")).alias("months_since")) \
           .agg(F.count(F.lit(1)).alias("n_active"))
    return agg.join(size, "cohort_month").select(
        "cohort_month", F.col("months_since").cast("int"), "n_active", "cohort_size")


def basket_size_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Number of orders per count of distinct products among counted lines."""
    t = ShopTables(spark, base)
    baskets = (counted_lines(t.shop_orders, t.order_lines)
               .groupBy("order_id").agg(F.count_distinct("product_id").alias("n_products")))
    return (baskets.groupBy(F.col("n_products").cast("int").alias("n_products"))
                   .agg(F.count(F.lit(1)).alias("n_orders")))


def product_pair_affinity(spark: SparkSession, base: str, min_count: int = 20) -> DataFrame:
    """Product pairs bought together in at least ``min_count`` orders: support, confidence, lift.

    A pair can only reach ``min_count`` baskets if each product does, so
    products below it are dropped before pairs are formed.  Pairs are formed
    inside an order only, and an order holds at most twelve line numbers, so
    the pair rows per order are bounded (at most 66).
    """
    t = ShopTables(spark, base)
    baskets = (counted_lines(t.shop_orders, t.order_lines)
               .select("order_id", "product_id").distinct())
    n_baskets = baskets.agg(F.count_distinct("order_id").alias("N"))
    support = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    frequent = baskets.join(support.filter(F.col("n") >= min_count), "product_id", "left_semi")
    a = frequent.select("order_id", F.col("product_id").alias("product_a"))
    b = frequent.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (a.join(b, "order_id").filter(F.col("product_a") < F.col("product_b"))
              .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_ab"))
              .filter(F.col("n_ab") >= min_count))
    sa = support.select(F.col("product_id").alias("product_a"), F.col("n").alias("n_a"))
    sb = support.select(F.col("product_id").alias("product_b"), F.col("n").alias("n_b"))
    x = pairs.join(sa, "product_a").join(sb, "product_b").crossJoin(F.broadcast(n_baskets))
    n = F.col("N").cast("double")
    sup = F.col("n_ab") / n
    return x.select(
        "product_a", "product_b", "n_ab", sup.alias("support"),
        (F.col("n_ab") / F.col("n_a").cast("double")).alias("confidence_ab"),
        (sup / ((F.col("n_a") / n) * (F.col("n_b") / n))).alias("lift"))


def product_return_rates(spark: SparkSession, base: str) -> DataFrame:
    """Return rate per product from the return flags of its lines."""
    t = ShopTables(spark, base)
    lines = (t.order_lines.select("order_id", "line_no", "product_id", "quantity", "return_flag")
             .filter(F.col("quantity") > 0)
             .dropDuplicates(["order_id", "line_no"]))
    per = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("return_flag") == "R", 1)).alias("n_returned"))
    x = per.join(t.products.select("product_id", "brand"), "product_id", "left")
    return x.select("product_id", "brand", "n_lines", "n_returned",
                    safe_ratio(F.col("n_returned"), F.col("n_lines")).alias("return_rate"))


def shipping_delay_stats(spark: SparkSession, base: str) -> DataFrame:
    """Shipping delay in hours per market and order month: count, median and p90."""
    t = ShopTables(spark, base)
    lines = (t.order_lines.select("order_id", "line_no", "ship_ts")
             .filter(F.col("ship_ts").isNotNull()))
    orders = orders_by_id(t.shop_orders, ["market_id", "order_ts"])
    x = (lines.join(orders, "order_id").dropDuplicates(["order_id", "line_no"])
              .select("market_id", month_start("order_ts").alias("month"),
                      (seconds_between("ship_ts", "order_ts") / 3600.0).alias("delay_hours")))
    counts = x.groupBy("market_id", "month").agg(
        F.count(F.when(F.col("delay_hours") >= 0, 1)).alias("n_shipped"),
        F.count(F.when(F.col("delay_hours") < 0, 1)).alias("n_negative"))
    pct = nearest_rank(x.filter(F.col("delay_hours") >= 0), ["market_id", "month"],
                       "delay_hours", {"p50_hours": 0.5, "p90_hours": 0.9})
    return counts.join(pct.drop("n"), ["market_id", "month"], "left").select(
        "market_id", "month", "n_shipped", "n_negative", "p50_hours", "p90_hours")


def _daily_market_revenue(t: ShopTables) -> DataFrame:
    orders = _per_order(t, ["market_id", "order_ts"])
    return orders.groupBy("market_id", utc_date("order_ts").alias("day")).agg(sum_revenue())


def daily_revenue_running_total(spark: SparkSession, base: str) -> DataFrame:
    """Daily revenue per market and its month-to-date running total."""
    t = ShopTables(spark, base)
    daily = _daily_market_revenue(t)
    w = (Window.partitionBy("market_id", month_start("day")).orderBy("day")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("market_id", "day", "revenue",
                        F.sum("revenue").over(w).cast(REVENUE_TYPE).alias("month_to_date"))


def new_vs_returning_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Monthly revenue from shoppers' first orders versus later orders."""
    t = ShopTables(spark, base)
    first = _first_orders(t)
    orders = _per_order(t, ["shopper_id", "order_ts"]).filter(F.col("shopper_id").isNotNull())
    flagged = orders.join(first.select("order_id", F.lit(True).alias("_first")), "order_id", "left")
    is_first = F.col("_first").isNotNull()
    monthly = flagged.groupBy(month_start("order_ts").alias("month")).agg(
        zero_if_null(F.sum(F.when(is_first, F.col("revenue")))).cast(REVENUE_TYPE).alias("new_revenue"),
        zero_if_null(F.sum(F.when(~is_first, F.col("revenue")))).cast(REVENUE_TYPE)
        .alias("returning_revenue"))
    new = first.groupBy(month_start("order_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("n_new_shoppers"))
    return monthly.join(new, "month", "left").select(
        "month", "new_revenue", "returning_revenue",
        F.coalesce("n_new_shoppers", F.lit(0)).cast("bigint").alias("n_new_shoppers"))


def segment_revenue_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Monthly revenue with one column per current shopper segment (and ``other``)."""
    t = ShopTables(spark, base)
    cur = current_shoppers(t.shoppers).select("shopper_id", norm_lower("segment").alias("_seg"))
    x = _shopper_month_revenue(t).join(cur, "shopper_id", "left")
    segment = F.when(F.col("_seg").isin(*SEGMENTS), F.col("_seg")).otherwise("other")
    wide = (x.withColumn("segment", segment)
             .groupBy("month").pivot("segment", [*SEGMENTS, "other"]).agg(F.sum("revenue")))
    return wide.select("month", *[zero_if_null(F.col(s)).cast(REVENUE_TYPE).alias(s)
                                  for s in (*SEGMENTS, "other")])


def launch_performance(spark: SparkSession, base: str, days: int = 30) -> DataFrame:
    """Units and revenue of each product in its first ``days`` days after launch."""
    t = ShopTables(spark, base)
    lines = counted_lines(t.shop_orders, t.order_lines, ["order_ts"])
    daily = lines.groupBy("product_id", utc_date("order_ts").alias("day")).agg(
        F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue"))
    products = t.products.select("product_id", "launched_on")
    early = (daily.join(products, "product_id")
                  .filter((F.col("day") >= F.col("launched_on"))
                          & (F.col("day") < F.date_add("launched_on", days)))
                  .groupBy("product_id").agg(F.sum("units").alias("units"),
                                             F.sum("revenue").alias("revenue")))
    return products.join(early, "product_id", "left").select(
        "product_id", "launched_on",
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        zero_if_null(F.col("revenue")).cast(REVENUE_TYPE).alias("revenue"))


def guest_checkout_share(spark: SparkSession, base: str) -> DataFrame:
    """Share of guest (no shopper) orders per channel and month."""
    t = ShopTables(spark, base)
    orders = orders_by_id(t.shop_orders, ["shopper_id", "channel", "order_ts"])
    channel = F.coalesce(norm_lower("channel"), F.lit("unknown"))
    agg = orders.groupBy(channel.alias("channel"), month_start("order_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count(F.when(F.col("shopper_id").isNull(), 1)).alias("n_guest"))
    return agg.withColumn("guest_share", safe_ratio(F.col("n_guest"), F.col("n_orders")))


def duplicate_skus(spark: SparkSession, base: str) -> DataFrame:
    """Shop codes (trimmed, upper-cased) held by more than one product."""
    t = ShopTables(spark, base)
    x = t.products.select(F.upper(F.trim("sku")).alias("sku"), "product_id", "is_active")
    agg = x.groupBy("sku").agg(
        F.count_distinct("product_id").alias("n_products"),
        F.array_sort(F.collect_set("product_id")).alias("product_ids"),
        F.count(F.when(F.col("is_active"), 1)).alias("n_active"))
    return agg.filter(F.col("n_products") >= 2)


def daily_revenue_anomalies(spark: SparkSession, base: str, lookback: int = 28,
                            threshold: float = 3.0) -> DataFrame:
    """Market days whose revenue is more than ``threshold`` standard deviations off the
    previous ``lookback`` days (zero-filled between a market's first and last day)."""
    t = ShopTables(spark, base)
    daily = _daily_market_revenue(t)
    span = daily.groupBy("market_id").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select("market_id", F.explode(F.sequence("lo", "hi")).alias("day"))
    filled = (days.join(daily, ["market_id", "day"], "left")
                  .select("market_id", "day",
                          F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue")))
    w = Window.partitionBy("market_id").orderBy("day").rowsBetween(-lookback, -1)
    x = filled.select("market_id", "day", "revenue",
                      F.count(F.lit(1)).over(w).alias("_n"),
                      F.avg("revenue").over(w).alias("mean"),
                      F.stddev_samp("revenue").over(w).alias("std"))
    z = F.when(F.col("std") != 0, (F.col("revenue") - F.col("mean")) / F.col("std"))
    return (x.filter(F.col("_n") == lookback).withColumn("z", z)
             .filter(F.abs("z") > threshold)
             .select("market_id", "day", "revenue", "mean", "std", "z"))


def weekly_kpi_report(spark: SparkSession, base: str) -> DataFrame:
    """Weekly orders, revenue, active users, buyers and purchase conversion."""
    t = ShopTables(spark, base)
    orders = (orders_by_id(t.shop_orders, ["order_ts"])
              .groupBy(week_start("order_ts").alias("week"))
              .agg(F.count(F.lit(1)).alias("n_orders")))
    revenue = (_per_order(t, ["order_ts"])
               .groupBy(week_start("order_ts").alias("week")).agg(sum_revenue()))
    ev = clean_events(t.web_events).filter(F.col("user_id").isNotNull())
    users = (ev.groupBy(week_start("event_ts").alias("week"), "user_id")
               .agg(F.max((F.col("event_type") == "purchase").cast("int")).alias("_buyer"))
               .groupBy("week")
               .agg(F.count(F.lit(1)).alias("n_users"), F.sum("_buyer").alias("n_buyers")))
    x = orders.join(revenue, "week", "full").join(users, "week", "full")
    return x.select(
        "week",
        F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders"),
        zero_if_null(F.col("revenue")).alias("revenue"),
        F.coalesce("n_users", F.lit(0)).cast("bigint").alias("n_users"),
        F.coalesce("n_buyers", F.lit(0)).cast("bigint").alias("n_buyers"),
        safe_ratio(F.col("n_buyers"), F.col("n_users")).alias("conversion"))


def shopper_360(spark: SparkSession, base: str) -> DataFrame:
    """One profile row per current shopper: contact, market, orders, revenue, web activity."""
    t = ShopTables(spark, base)
    cur = current_shoppers(t.shoppers).select(
        "shopper_id", norm_lower("email").alias("email"), "segment", "market_id")
    codes = _markets(t).select("market_id", "market_code")
    orders = (orders_by_id(t.shop_orders, ["shopper_id"])
              .filter(F.col("shopper_id").isNotNull())
              .groupBy("shopper_id").agg(F.count(F.lit(1)).alias("n_orders")))
    spend = _per_shopper(t).select("shopper_id", "revenue")
    events = (clean_events(t.web_events).filter(F.col("user_id").isNotNull())
              .groupBy(F.col("user_id").alias("shopper_id"))
              .agg(F.count(F.lit(1)).alias("n_events"), F.max("event_ts").alias("last_event_ts")))
    x = (cur.join(codes, "market_id", "left").join(orders, "shopper_id", "left")
            .join(spend, "shopper_id", "left").join(events, "shopper_id", "left"))
    return x.select(
        "shopper_id", "email", "segment", "market_code",
        F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders"),
        zero_if_null(F.col("revenue")).alias("revenue"),
        F.coalesce("n_events", F.lit(0)).cast("bigint").alias("n_events"),
        "last_event_ts")


def daily_rates(rates: DataFrame, days: DataFrame) -> DataFrame:
    """(currency, day, eur_per_unit): for each wanted day the rate of that day or the latest before it.

    ``days`` holds distinct (currency, day).  A currency has one row per
    calendar day, so the window is small.  Days before a first rate keep null.
    """
    known = rates.select("currency", F.col("rate_date").alias("day"), "eur_per_unit", F.lit(False).alias("_wanted"))
    wanted = days.select("currency", "day", F.lit(None).cast("decimal(12,8)").alias("eur_per_unit"),
                         F.lit(True).alias("_wanted"))
    per_day = known.unionByName(wanted).groupBy("currency", "day").agg(
        F.max("eur_per_unit").alias("eur_per_unit"), F.max("_wanted").alias("_wanted"))
    so_far = Window.partitionBy("currency").orderBy("day")
    return (per_day.withColumn("eur_per_unit", F.last("eur_per_unit", ignorenulls=True).over(so_far))
                   .filter("_wanted").drop("_wanted"))


def revenue_in_reporting_currency(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per market and month in EUR, at the rate of each order's day.

    Lines are summed per market, currency and day before they meet the rates:
    sums are exact, so converting them once equals converting every line.
    """
    t = ShopTables(spark, base)
    per_day = (counted_lines(t.shop_orders, t.order_lines, ["market_id", "currency", "order_ts"])
               .groupBy("market_id", "currency", F.to_date("order_ts").alias("day"))
               .agg(F.sum("revenue").cast("decimal(25,4)").alias("_revenue"), F.count(F.lit(1)).alias("_lines")))
    rates = daily_rates(t.fx_rates, per_day.select("currency", "day").distinct())
    return (per_day.join(rates, ["currency", "day"], "left")
                   .groupBy("market_id", month_start("day").alias("month"))
                   .agg(F.round(F.sum(F.col("_revenue") * F.col("eur_per_unit")), 2).cast("decimal(38,2)")
                         .alias("revenue_eur"),
                        F.coalesce(F.sum(F.when(F.col("eur_per_unit").isNull(), F.col("_lines"))), F.lit(0))
                         .alias("n_unconverted")))
