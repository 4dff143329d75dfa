"""Ingest pipelines write tables that agree with their reference SQL."""

import pytest

from tests.compare import assert_same
from tidemark.plans import ingest, reference_sql

JOBS = {
    "ingest_shop_orders": ingest.ingest_shop_orders,
    "ingest_order_lines": ingest.ingest_order_lines,
    "current_shoppers": ingest.current_shoppers_table,
    "upsert_shopper_updates": ingest.upsert_shopper_updates,
    "dedupe_web_events": ingest.dedupe_web_events,
    "ingest_products": ingest.ingest_products,
    "load_markets": ingest.load_markets,
    "shopper_history_scd2": ingest.shopper_history_scd2,
    "orders_with_shopper_as_of": ingest.orders_with_shopper_as_of,
    "quarantine_bad_events": ingest.quarantine_bad_events,
    "events_by_day_backfill": ingest.events_by_day_backfill,
    "order_facts": ingest.order_facts,
    "order_total_reconciliation": ingest.order_total_reconciliation,
    "order_quality_report": ingest.order_quality_report,
    "identity_email_groups": ingest.identity_email_groups,
    "erase_shoppers": ingest.erase_shoppers,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, sf001, name):
    df = JOBS[name](spark, sf001)
    n = assert_same(df, sf001, reference_sql(name))
    assert n > 0 or name == "identity_email_groups"
