"""Physical-plan properties that matter at scale: pruning, pushdown, few shuffles."""

import re

from tidemark.operators.sessions import sessionize
from tidemark.plans import clickstream, sales, stock


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_line_scan_is_pruned_and_filtered(spark, sf001):
    plan = _plan(sales.revenue_by_region_year(spark, sf001))
    scans = [line for line in plan.splitlines() if "order_lines.parquet" in line]
    assert scans, plan
    read = re.search(r"ReadSchema: struct<([^>]*)>", scans[0]).group(1)
    assert "ship_ts" not in read and "return_flag" not in read and "product_id" not in read
    assert "GreaterThan(quantity,0)" in scans[0] and "IsNotNull(unit_price)" in scans[0]


def test_revenue_report_shuffles_lines_once(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(sales.revenue_by_region_year(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # lines by order_id, orders by order_id, final (region, year) groups; markets are broadcast.
    assert plan.count("Exchange hashpartitioning") == 3, plan


def test_events_are_sorted_once_before_the_dedupe(spark, sf001):
    plan = _plan(clickstream.daily_activity(spark, sf001))
    assert len(re.findall(r"Sort \[event_id", plan)) == 1, plan


def test_sessions_never_window_raw_events_by_user_alone(spark, sf001):
    plan = _plan(clickstream.user_sessions(spark, sf001))
    windows = [line for line in plan.splitlines() if "windowspecdefinition(user_id" in line]
    assert windows
    # Windows over raw events are keyed by (user_id, bucket); the only user_id-only window
    # runs over the per-bucket local-session table.
    for line in windows:
        spec = line[line.index("windowspecdefinition(user_id"):]
        assert spec.startswith("windowspecdefinition(user_id#") and (
            ", _b#" in spec.split(")")[0] or "_local#" in spec.split(")")[0]), line


def test_sessionize_shuffles_only_the_rows_that_are_kept(spark, sf001):
    events = spark.read.parquet(f"{sf001}/web_events.parquet")
    plan = _plan(sessionize(events, "device_id", "event_ts").filter("event_type = 'purchase'"))
    # One scan has just the columns that tell where sessions start, the other just the purchases.
    bare, bought = sorted((line for line in plan.splitlines() if "FileScan" in line), key=lambda x: "EqualTo(event_type,purchase)" in x)
    assert "page_url" not in bare and "EqualTo(event_type,purchase)" in bought, plan


def test_daily_stock_rows_are_dealt_out_by_their_number(spark):
    # Small in bytes, so that Spark alone would put all of them into one task.
    days = spark.range(2000).selectExpr("id % 50 AS product_id", "id AS day")
    dealt = stock.by_product(days, days, task_rows=100).groupBy("product_id", "day").count()
    assert dealt.rdd.getNumPartitions() == 21
    assert dealt.count() == 2000
