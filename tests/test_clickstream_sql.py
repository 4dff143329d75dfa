"""Clickstream reports agree with their reference SQL on the sample tables."""

import pytest

from tests.compare import assert_same
from tidemark.plans import clickstream

REPORTS = [
    "daily_activity", "user_sessions", "device_sessions", "daily_session_stats", "daily_funnel",
    "cohort_retention", "top_search_terms", "top_pages", "product_conversion",
    "cart_abandonment", "ab_test_conversion", "hourly_error_rate", "scripted_accounts",
    "ingest_delay_profile", "revenue_by_referrer", "sliding_active_users", "parse_event_props",
    "view_to_order_attribution", "search_effectiveness", "checkout_journeys",
]


def test_views_count_up_to_24_hours_before_an_order(spark, scratch_dir):
    from pyspark.sql import functions as F

    from tidemark.sources.tables import SCHEMAS

    def table(name, rows):
        df = spark.createDataFrame(rows, "key bigint, user bigint, at string")
        columns = {"shop_orders": ("order_id", "shopper_id", "order_ts"), "web_events": ("event_id", "user_id", "event_ts")}
        for old, new in zip(("key", "user", "at"), columns[name]):
            df = df.withColumnRenamed(old, new)
        df = df.withColumns({"event_type": F.lit(" Page_View"), "product_id": F.lit(1)} if name == "web_events" else {})
        df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                    for f in SCHEMAS[name].fields]).write.parquet(f"{scratch_dir}/{name}.parquet")

    # Exactly 24 hours before, a microsecond more, the same instant, just before, and a guest.
    table("shop_orders", [(i, None if i == 5 else i, "2025-03-02 12:00:00") for i in range(1, 6)])
    table("web_events", [(1, 1, "2025-03-01 12:00:00"), (2, 2, "2025-03-01 11:59:59.999999"),
                         (3, 3, "2025-03-02 12:00:00"), (4, 4, "2025-03-02 11:59:59.999999"), (5, None, "2025-03-02 11:00:00")])
    row = clickstream.view_to_order_attribution(spark, scratch_dir).first()
    assert (row["n_orders"], row["n_attributed"], row["share"]) == (5, 2, 0.4)
