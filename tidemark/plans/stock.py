"""Stock reports: daily stock levels against what was sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import safe_ratio, utc_date
from tidemark.operators.sessions import sessionize
from tidemark.plans.common import clean_events, orders_by_id
from tidemark.sources.tables import ShopTables


TASK_ROWS = 500_000  # narrow rows compress so well that tasks sized by shuffled bytes would hold millions


def daily_units(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """(product_id, day, units): quantities ordered per UTC day, priced or not.

    A line counts if its order exists and its quantity is positive; repeated
    rows count once.  A best-seller is reduced to one row per day.
    """
    tasks = 1 + lines.count() // TASK_ROWS
    sold = lines.select("order_id", "line_no", "product_id", "quantity").filter(F.col("quantity") > 0)
    return (sold.repartition(tasks, "order_id")
                .join(orders_by_id(orders.repartition(tasks, "order_id"), ["order_ts"]), "order_id")
                .dropDuplicates(["order_id", "line_no"])
                .groupBy("product_id", utc_date("order_ts").alias("day"))
                .agg(F.sum("quantity").alias("units")))


def by_product(days: DataFrame, snapshots: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """``days`` dealt out by product, with about ``task_rows`` rows of ``snapshots`` in a task.

    Counting the snapshots reads only Parquet footers.
    """
    return days.repartition(1 + snapshots.count() // task_rows, "product_id")


def stockout_impact(spark: SparkSession, base: str, history: int = 28) -> DataFrame:
    """Demand lost per product and day out of stock, against its latest in-stock days.

    Stock levels and sales are stacked and combined per product and day
    after one shuffle by product.  A product has one row per calendar day,
    so the windows stay small however much it sells.
    """
    t = ShopTables(spark, base)
    stock = t.inventory_snapshots.select("product_id", F.col("snapshot_date").alias("day"), "stock_units",
                                         F.lit(None).cast("bigint").alias("units"))
    sales = daily_units(t.shop_orders, t.order_lines).select(
        "product_id", "day", F.lit(None).cast("int").alias("stock_units"), "units")
    days = (by_product(stock.unionByName(sales), t.inventory_snapshots).groupBy("product_id", "day")
                 .agg(F.max("stock_units").alias("stock_units"),
                      F.coalesce(F.max("units"), F.lit(0)).alias("units_sold"))
                 .filter(F.col("stock_units").isNotNull())
                 .withColumn("_in_stock", F.col("stock_units") > 0))
    by_day = Window.partitionBy("product_id").orderBy("day")
    latest = Window.partitionBy("product_id", "_in_stock").orderBy("day").rowsBetween(1 - history, 0)
    usual = F.when(F.col("_in_stock"), F.avg("units_sold").over(latest))
    lost = F.col("expected_units") - F.col("units_sold")
    return (days.withColumn("_usual", usual)
                .withColumn("expected_units", F.last("_usual", ignorenulls=True).over(by_day))
                .filter(~F.col("_in_stock"))
                .select("product_id", "day", "units_sold", "expected_units",
                        F.when(lost < 0, 0.0).otherwise(lost).alias("lost_units")))


def stock_cover(spark: SparkSession, base: str, days: int = 28) -> DataFrame:
    """Days that each product's stock lasts at its average sales of the last ``days`` days.

    The report day is a single value, read first so that the scan of the
    orders skips everything before the period.
    """
    t = ShopTables(spark, base)
    stock = t.inventory_snapshots
    report_day = F.lit(stock.agg(F.max("snapshot_date")).first()[0]).cast("date")
    recent = ((F.col("order_ts") >= F.date_sub(report_day, days - 1).cast("timestamp"))
              & (F.col("order_ts") < F.date_add(report_day, 1).cast("timestamp")))
    sold = (daily_units(t.shop_orders.filter(recent), t.order_lines)
            .groupBy("product_id").agg((F.sum("units") / days).alias("_daily")))
    latest = (stock.filter(F.col("stock_units").isNotNull()).groupBy("product_id")
                   .agg(F.max(F.struct("snapshot_date", "stock_units")).alias("_s")))
    level = F.greatest(F.col("_s.stock_units"), F.lit(0))
    return (latest.join(sold, "product_id", "left")
                  .select("product_id", F.col("_s.snapshot_date").alias("stock_date"), level.alias("stock_units"),
                          F.coalesce("_daily", F.lit(0.0)).alias("daily_units"))
                  .withColumn("days_left", safe_ratio(F.col("stock_units"), F.col("daily_units"))))


def stock_outs(snapshots: DataFrame) -> DataFrame:
    """(product_id, out_from, out_until): runs of days at or below zero without a day above between them.

    Days that were not counted belong to the run around them.
    """
    counted = snapshots.filter(F.col("stock_units").isNotNull()).select(
        "product_id", "snapshot_date", (F.col("stock_units") > 0).alias("_in_stock"))
    days = by_product(counted, snapshots).groupBy("product_id", "snapshot_date").agg(F.max("_in_stock").alias("_in_stock"))
    refills = F.count_if("_in_stock").over(Window.partitionBy("product_id").orderBy("snapshot_date"))
    return (days.withColumn("_run", refills).filter(~F.col("_in_stock")).groupBy("product_id", "_run")
                .agg(F.min("snapshot_date").alias("out_from"), F.max("snapshot_date").alias("out_until")).drop("_run"))


def stockout_visits(spark: SparkSession, base: str) -> DataFrame:
    """Visits that met a product out of stock, and what they bought after looking at it.

    Stock-outs are spread over their days, so that a page view finds its
    stock-out by product and day.  All events tell where visits begin, but only
    page views that met a stock-out, and purchases, are carried on from there.
    What a visit bought later is read off the last purchases of its two latest
    products, whatever the number of purchases.
    """
    t = ShopTables(spark, base)
    events = clean_events(t.web_events.select("event_id", "device_id", "event_type", "event_ts", "ingest_ts", "product_id"))
    events = events.drop("event_id", "ingest_ts").checkpoint()
    visit = ["device_id", "session_start"]
    out_days = stock_outs(t.inventory_snapshots).withColumn("day", F.explode(F.sequence("out_from", "out_until")))
    views = (events.filter("event_type = 'page_view'").withColumn("day", utc_date("event_ts"))
                   .join(out_days, ["product_id", "day"]).drop("day"))
    purchases = events.filter("event_type = 'purchase' AND product_id IS NOT NULL")
    seen = (sessionize(events, "device_id", "event_ts", rows=views.unionByName(purchases, allowMissingColumns=True))
            .groupBy(*visit, "product_id", "event_type", "out_from", "out_until")
            .agg(F.min("event_ts").alias("met_ts"), F.max("event_ts").alias("bought_ts")).checkpoint())
    met = seen.filter("event_type = 'page_view'").drop("event_type", "bought_ts")
    bought = seen.filter("event_type = 'purchase'").select(*visit, "product_id", "bought_ts")
    place = F.row_number().over(Window.partitionBy(*visit).orderBy(F.desc("bought_ts"), "product_id"))
    latest = (bought.withColumn("_place", place).filter("_place <= 2").groupBy(*visit)
                    .agg(F.max(F.when(F.col("_place") == 1, F.col("product_id"))).alias("_latest"),
                         F.max("bought_ts").alias("_latest_ts"),
                         F.max(F.when(F.col("_place") == 2, F.col("bought_ts"))).alias("_next_ts")))
    other_ts = F.when(F.col("_latest") != F.col("product_id"), F.col("_latest_ts")).otherwise(F.col("_next_ts"))
    return (met.join(bought, [*visit, "product_id"], "left").join(latest, visit, "left")
               .groupBy("product_id", "out_from", "out_until")
               .agg(F.count(F.lit(1)).alias("n_sessions"),
                    F.count_if(F.col("bought_ts") > F.col("met_ts")).alias("n_bought_same"),
                    F.count_if(other_ts > F.col("met_ts")).alias("n_bought_other")))
