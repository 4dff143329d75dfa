"""Approximate and sampling jobs stay within their stated error bounds of the exact answer."""

import math

from pyspark.sql import functions as F

from tidemark.functions.columns import url_path, utc_date
from tidemark.plans import clickstream
from tidemark.plans.common import clean_events
from tidemark.sources.tables import ShopTables


def _events(spark, base):
    return clean_events(ShopTables(spark, base).web_events)


def test_approx_daily_users_within_five_percent(spark, sf001):
    got = {r["day"]: r for r in clickstream.approx_daily_users(spark, sf001).collect()}
    exact = (_events(spark, sf001).filter(F.col("user_id").isNotNull())
             .groupBy(utc_date("event_ts").alias("day"))
             .agg(F.count_distinct("user_id").alias("u"), F.count(F.lit(1)).alias("n")).collect())
    assert len(got) == len(exact) > 0
    for r in exact:
        assert got[r["day"]]["n_events"] == r["n"]
        assert abs(got[r["day"]]["n_users_est"] - r["u"]) <= 0.05 * r["u"]


def test_approx_page_reach_within_five_percent(spark, sf001):
    got = {r["path"]: r for r in clickstream.approx_page_reach(spark, sf001).collect()}
    exact = (_events(spark, sf001).filter(F.col("event_type") == "page_view")
             .groupBy(url_path("page_url").alias("path"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("device_id").alias("d")).collect())
    assert len(got) == len(exact) > 0
    for r in exact:
        assert got[r["path"]]["n_views"] == r["n"]
        assert abs(got[r["path"]]["n_devices_est"] - r["d"]) <= 0.05 * r["d"]


def test_session_quantiles_rank_error_within_one_percent(spark, sf001):
    got = {r["day"]: r for r in clickstream.approx_session_length_quantiles(spark, sf001).collect()}
    sessions = clickstream.user_sessions(spark, sf001).select(
        utc_date("session_start").alias("day"),
        ((F.unix_micros("session_end") - F.unix_micros("session_start")) / 1e6).alias("s")).toPandas()
    assert len(got) == sessions["day"].nunique() > 0
    for day, g in sessions.groupby("day"):
        xs = sorted(g["s"])
        n = len(xs)
        assert got[day]["n_sessions"] == n
        for name, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p99", 0.99)):
            v = got[day][name]
            lo = sum(1 for x in xs if x < v) + 1
            hi = sum(1 for x in xs if x <= v)
            target = max(1, math.ceil(p * n))
            slack = 0.01 * n
            assert lo - slack <= target <= hi + slack, (day, name, v, lo, hi, target)


def test_approx_top_products_bounds(spark, sf001):
    got = clickstream.approx_top_products(spark, sf001).toPandas()
    exact = (_events(spark, sf001)
             .filter((F.col("event_type") == "purchase") & F.col("product_id").isNotNull())
             .groupBy(utc_date("event_ts").alias("day"), "product_id")
             .agg(F.count(F.lit(1)).alias("n")).toPandas())
    assert len(got) > 0
    for day, g in exact.groupby("day"):
        total = g["n"].sum()
        mine = got[got["day"] == day].set_index("product_id")
        assert list(mine.sort_values("rank")["rank"]) == list(range(1, len(mine) + 1))
        true = g.set_index("product_id")["n"]
        for pid, row in mine.iterrows():
            assert true[pid] <= row["n_est"] <= true[pid] + 0.001 * total
        fiftieth = sorted(true, reverse=True)[min(49, len(true) - 1)]
        must = set(true[true > fiftieth + 0.001 * total].index)
        assert must <= set(mine.index)


def test_stratified_sample_sizes_and_reproducibility(spark):
    from tests.conftest import data_dir

    base = str(data_dir() / "sf0.1")
    sample = clickstream.stratified_event_sample(spark, base)
    again = clickstream.stratified_event_sample(spark, base)
    assert sample.count() == again.count()
    assert sample.select("event_id").distinct().count() == sample.count()
    assert sample.exceptAll(again).count() == 0
    sizes = {r["event_type"]: r["c"] for r in
             sample.groupBy("event_type").agg(F.count(F.lit(1)).alias("c")).collect()}
    totals = (_events(spark, base).groupBy("event_type").agg(F.count(F.lit(1)).alias("n")).collect())
    for r in totals:
        m = 0.01 * r["n"]
        assert abs(sizes.get(r["event_type"], 0) - m) <= 4 * math.sqrt(m) + 1, r["event_type"]
