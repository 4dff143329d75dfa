"""One nightly load of all raw shop tables, published together.

Every run writes a folder of its own.  Its report is the last thing written, in
one file, and readers take the tables of the newest report: they see all tables
of a finished run or none of it, and a failed run changes nothing for them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import EVENT_TYPES, ORDER_STATUSES, json_object, norm_lower
from tidemark.plans.common import clean_events, small_dimension
from tidemark.session import run_folder
from tidemark.sources.tables import SCHEMAS, ShopTables, read_output

COUNTS = ("n_read", "n_repeats", "n_rejected", "n_written")
REPORT_SCHEMA = "run bigint, folder string, table_name string, " + ", ".join(f"{c} bigint" for c in COUNTS)
CLEAN = "clean"


def _outcome(**failures: Column) -> Column:
    """``clean``, or the names of all checks that failed; an unknown result fails."""
    failed = F.concat_ws("-", *[F.when(F.coalesce(bad, F.lit(True)), F.lit(name)) for name, bad in failures.items()])
    return F.when(failed == "", F.lit(CLEAN)).otherwise(failed)


def _checked_orders(orders: DataFrame, markets: DataFrame) -> DataFrame:
    known = small_dimension(markets.select("market_id").distinct().withColumn("_known", F.lit(True)))
    return (orders.distinct().withColumn("status", norm_lower("status")).join(known, "market_id", "left")
                  .withColumn("outcome", _outcome(unknown_market=F.col("_known").isNull(),
                                                  bad_status=~F.col("status").isin(*ORDER_STATUSES))))


def _checked_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    known = orders.select("order_id").distinct().withColumn("_known", F.lit(True))
    return (lines.repartition("order_id").distinct().join(known, "order_id", "left")
                 .withColumn("outcome", _outcome(order_not_loaded=F.col("_known").isNull(),
                                                 no_quantity=F.col("quantity") <= 0,
                                                 no_price=F.col("unit_price").isNull())))


def _checked_events(events: DataFrame) -> DataFrame:
    unpaid = F.col("event_type").eqNullSafe("purchase") & F.col("value").isNull()
    return clean_events(events).withColumn("outcome", _outcome(
        bad_type=~F.col("event_type").isin(*EVENT_TYPES), bad_props=json_object("props").isNull(), no_value=unpaid))


def loaded_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The clean copy of table ``name`` that one run wrote to ``folder``."""
    return read_output(spark, f"{folder}/{name}/outcome={CLEAN}", SCHEMAS[name])


def rejected_rows(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Rows of table ``name`` that one run rejected, with the failed checks in ``outcome``."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS[name].fields)
    return read_output(spark, f"{folder}/{name}", f"{columns}, outcome string").filter(F.col("outcome") != CLEAN)


def run_reports(spark: SparkSession, target: str) -> DataFrame:
    """The reports of all finished runs."""
    return read_output(spark, f"{target}/_reports", REPORT_SCHEMA)


def published_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Table ``name`` as the newest finished run published it; empty before the first run."""
    newest = run_reports(spark, target).agg(F.max(F.struct("run", "folder"))["folder"]).first()[0]
    if newest is None:
        return spark.createDataFrame([], SCHEMAS[name])
    return loaded_table(spark, f"{target}/{newest}", name)


def load_shop(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load all raw tables in ``source``, publish them in ``target`` and return the run's report."""
    t = ShopTables(spark, source)
    run = (run_reports(spark, target).agg(F.max("run")).first()[0] or 0) + 1
    name_of_run = f"run-{uuid.uuid4().hex}"
    folder = f"{target}/{name_of_run}"
    checks = {
        "shop_orders": lambda rows: _checked_orders(rows, loaded_table(spark, folder, "markets")),
        "order_lines": lambda rows: _checked_lines(rows, loaded_table(spark, folder, "shop_orders")),
        "web_events": _checked_events,
    }
    report = []
    for name in SCHEMAS:  # markets come before orders, and orders before their lines
        raw = getattr(t, name)
        check = checks.get(name, lambda rows: rows.distinct().withColumn("outcome", F.lit(CLEAN)))
        check(raw).select(*raw.columns, "outcome").write.partitionBy("outcome").parquet(f"{folder}/{name}")
        n_read = raw.count()
        written, rejected = loaded_table(spark, folder, name).count(), rejected_rows(spark, folder, name).count()
        report.append((run, name_of_run, name, n_read, n_read - written - rejected, rejected, written))
    report = spark.createDataFrame(report, REPORT_SCHEMA)
    report.coalesce(1).write.mode("append").parquet(f"{target}/_reports")
    return report.select("table_name", *COUNTS)


def nightly_shop_load(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Clean, check and publish all raw tables; returns rows read, repeated, rejected and written per table."""
    return load_shop(spark, base, (target or run_folder(spark, "nightly_shop_load")).rstrip("/"))
