"""The nightly load publishes all tables of a finished run, or none."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tidemark.plans import nightly
from tidemark.sources.tables import SCHEMAS, ShopTables


def content(df):
    return df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(20,0)"))).first()


def test_failed_run_publishes_nothing_and_rerun_gives_the_same_tables(spark, sf0001, scratch_dir, monkeypatch):
    target = f"{scratch_dir}/shop"
    assert nightly.published_table(spark, target, "shop_orders").isEmpty()
    nightly.load_shop(spark, sf0001, target)
    before = {name: content(nightly.published_table(spark, target, name)) for name in SCHEMAS}
    assert all(n > 0 for n, _ in before.values())

    def broken(rows):
        raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as patched:
        patched.setattr(nightly, "_checked_events", broken)
        with pytest.raises(RuntimeError):
            nightly.load_shop(spark, sf0001, target)
    assert nightly.run_reports(spark, target).count() == len(SCHEMAS)

    nightly.load_shop(spark, sf0001, target)
    assert {r["run"] for r in nightly.run_reports(spark, target).collect()} == {1, 2}
    assert {name: content(nightly.published_table(spark, target, name)) for name in SCHEMAS} == before


def test_rejected_rows_keep_their_reasons(spark, sf0001, scratch_dir):
    nightly.load_shop(spark, sf0001, f"{scratch_dir}/shop")
    folder = f"{scratch_dir}/shop/" + nightly.run_reports(spark, f"{scratch_dir}/shop").first()["folder"]
    lines = nightly.rejected_rows(spark, folder, "order_lines")
    got = lines.groupBy(F.col("outcome").contains("no_price").alias("no_price")).agg(
        F.count(F.lit(1)).alias("n"), F.count("unit_price").alias("n_priced")).filter("no_price")
    assert_same(got, sf0001, """SELECT true AS no_price, count(*) AS n, 0 AS n_priced
        FROM (SELECT DISTINCT * FROM order_lines) WHERE unit_price IS NULL""")
    written = nightly.published_table(spark, f"{scratch_dir}/shop", "order_lines")
    assert written.columns == ShopTables(spark, sf0001).order_lines.columns
    assert written.filter("quantity <= 0 or unit_price is null").isEmpty()
