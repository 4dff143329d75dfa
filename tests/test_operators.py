"""Operators against brute-force versions on hand-built rows (nulls, ties, repeats, hot keys)."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from tidemark.functions.columns import json_object, line_revenue, variant_field
from tidemark.operators.quantiles import nearest_rank
from tidemark.operators.sessions import sessionize
from tidemark.plans.common import clean_events, counted_lines

T0 = dt.datetime(2025, 3, 1, 23, 0, 0)


def _sessions_by_hand(rows, gap=1800):
    out = {}
    for key in {k for k, _ in rows if k is not None}:
        ts = sorted(t for k, t in rows if k == key and t is not None)
        start = None
        prev = None
        for t in ts:
            if prev is None or (t - prev).total_seconds() > gap:
                start = t
            out.setdefault((key, start), 0)
            out[(key, start)] += 1
            prev = t
    return out


def test_sessionize_ties_exact_gaps_and_bucket_edges(spark):
    m = dt.timedelta(minutes=1)
    rows = [("a", T0), ("a", T0), ("a", T0 + 30 * m), ("a", T0 + 61 * m),  # exact 30 min stays
            ("a", T0 + 91 * m), ("a", T0 + 200 * m), ("b", T0 + 59 * m), ("b", T0 + 61 * m),
            ("b", T0 + 5 * 60 * m), (None, T0), ("c", None)]
    df = spark.createDataFrame(rows, "k string, ts timestamp")
    got = {(r["k"], r["session_start"]): r["n"] for r in
           sessionize(df, "k", "ts").groupBy("k", "session_start")
           .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == _sessions_by_hand(rows)


def test_sessionize_random_hot_key(spark):
    rnd = random.Random(4)
    rows = []
    for key, n in (("hot", 3000), ("x", 50), ("y", 5)):
        t = T0
        for _ in range(n):
            t += dt.timedelta(seconds=rnd.choice([0, 5, 600, 1800, 1801, 4000, 20000]))
            rows.append((key, t))
    df = spark.createDataFrame(rows, "k string, ts timestamp").repartition(7)
    got = {(r["k"], r["session_start"]): r["n"] for r in
           sessionize(df, "k", "ts", bucket_seconds=900).groupBy("k", "session_start")
           .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == _sessions_by_hand(rows)


def test_sessionize_some_rows_by_the_pauses_of_all(spark):
    m = dt.timedelta(minutes=1)
    early = dt.datetime(1969, 12, 31, 23, 50)
    rows = [("a", T0, "view"), ("a", T0 + 25 * m, "scroll"), ("a", T0 + 50 * m, "buy"), ("a", T0 + 50 * m, "buy"),
            ("a", T0 + 81 * m, "buy"), ("b", early, "scroll"), ("b", early + 20 * m, "buy"),
            (None, T0, "buy"), ("c", None, "buy")]
    df = spark.createDataFrame(rows, "k string, ts timestamp, what string")
    buys = df.filter("what = 'buy'").withColumn("n", F.lit(1))
    want = [("a", T0, 1), ("a", T0, 1), ("a", T0 + 81 * m, 1), ("b", early, 1)]
    got = sessionize(df, "k", "ts", rows=buys).select("k", "session_start", "n")
    assert sorted(tuple(r) for r in got.collect()) == want


def test_nearest_rank_matches_sorted_lists(spark):
    rnd = random.Random(9)
    rows = [("big", float(rnd.randint(0, 500))) for _ in range(5000)]
    rows += [("one", 3.0), ("two", 1.0), ("two", 2.0), ("nulls", None), ("nulls", 7.0)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(5)
    got = {r["g"]: r for r in nearest_rank(df, ["g"], "x", {"p50": 0.5, "p90": 0.9}).collect()}
    for g in {g for g, _ in rows}:
        xs = sorted(x for gg, x in rows if gg == g and x is not None)
        for name, p in (("p50", 0.5), ("p90", 0.9)):
            assert got[g][name] == xs[max(1, math.ceil(p * len(xs))) - 1]
        assert got[g]["n"] == len(xs)


def test_counted_lines_rules(spark):
    orders = spark.createDataFrame(
        [(1, "paid"), (1, "paid"), (2, "PAID "), (3, "placed")], "order_id bigint, status string")
    lines = spark.createDataFrame(
        [(1, 1, 10, 2, "5.00", "0.10"), (1, 1, 10, 2, "5.00", "0.10"),   # repeated row
         (1, 2, 11, 0, "5.00", "0.00"),                                  # zero quantity
         (2, 1, 12, 1, None, "0.00"),                                    # no price
         (9, 1, 13, 1, "1.00", "0.00"),                                  # orphan
         (3, 1, 14, 3, "1.99", "0.30")],
        "order_id bigint, line_no int, product_id bigint, quantity int, unit_price string, "
        "discount string")
    lines = (lines.withColumn("unit_price", F.col("unit_price").cast("decimal(12,2)"))
                  .withColumn("discount", F.col("discount").cast("decimal(3,2)")))
    got = sorted((r["order_id"], r["line_no"], str(r["revenue"]))
                 for r in counted_lines(orders, lines).collect())
    assert got == [(1, 1, "9.0000"), (3, 1, "4.1790")]


def test_clean_events_keeps_earliest_copy(spark):
    # Made-up clickstream rows: two copies of event 1 that also differ in event time.
    rows = [(1, "2025-03-01 10:00:00", "2025-03-01 10:05:00", " Purchase "),
            (1, "2025-03-01 11:00:00", "2025-03-01 10:01:00", "purchase"),
            (2, "2025-03-01 12:00:00", "2025-03-03 12:00:00", "LOGIN")]
    df = (spark.createDataFrame(rows, "event_id bigint, event_ts string, ingest_ts string, event_type string")
               .withColumn("event_ts", F.col("event_ts").cast("timestamp"))
               .withColumn("ingest_ts", F.col("ingest_ts").cast("timestamp")))
    got = {r["event_id"]: (r["event_ts"].hour, r["event_type"]) for r in clean_events(df).collect()}
    assert got == {1: (11, "purchase"), 2: (12, "login")}


def test_json_props_validity_and_types(spark):
    # Made-up props texts, including truncated and wrongly typed members.
    rows = [('{"ref":"ad","pos":2,"ab":"B"}',), ('{"ref":"a',), ('[1]',), ('{"pos":"2"}',),
            ('{"cart":[1,2]}',), ("",), (None,)]
    df = spark.createDataFrame(rows, "props string")
    v = json_object("props")
    got = [tuple(r) for r in df.select(v.isNotNull(), variant_field(v, "$.ref", "string"),
                                       variant_field(v, "$.pos", "int"),
                                       variant_field(v, "$.cart", "array<bigint>")).collect()]
    assert got == [(True, "ad", 2, None), (False, None, None, None), (False, None, None, None),
                   (True, None, None, None), (True, None, None, [1, 2]),
                   (False, None, None, None), (False, None, None, None)]


def test_line_revenue_is_exact(spark):
    df = spark.createDataFrame([(3, "19.99", "0.15")], "q int, p string, d string").select(
        line_revenue(F.col("q"), F.col("p").cast("decimal(12,2)"), F.col("d").cast("decimal(3,2)"))
        .alias("r"))
    assert str(df.collect()[0]["r"]) == "50.9745"


def test_session_rollup_matches_hand_sessions(spark):
    from tidemark.operators.sessions import session_rollup

    rnd = random.Random(11)
    rows = []
    for key, n in (("hot", 2000), ("x", 40), ("y", 3)):
        t = T0
        for _ in range(n):
            t += dt.timedelta(seconds=rnd.choice([0, 5, 600, 1800, 1801, 3599, 4000, 20000]))
            rows.append((key, t, rnd.choice([None, 1, 2, 3])))
    rows += [(None, T0, 1), ("z", None, 1)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, u int").repartition(5)
    got = {(r["k"], r["session_start"]): (r["n_events"], r["n_u"], r["session_end"]) for r in
           session_rollup(df, "k", "ts", bucket_seconds=900,
                          measures={"n_u": (F.col("u"), "distinct")}).collect()}
    want_counts = _sessions_by_hand([(k, t) for k, t, _ in rows])
    assert {k: v[0] for k, v in got.items()} == want_counts
    for (k, start), (_, n_u, end) in got.items():
        members = [(t, u) for kk, t, u in rows if kk == k and t is not None and start <= t <= end]
        assert n_u == len({u for _, u in members if u is not None})


def test_clean_events_filter_applies_to_the_winning_copy(spark):
    # Made-up clickstream rows: event 1's first copy is a purchase, its later copy a view.
    rows = [(1, "2025-03-01 10:00:00", "2025-03-01 10:01:00", "purchase", "u1"),
            (1, "2025-03-01 10:00:00", "2025-03-01 10:05:00", "page_view", "u1"),
            (2, "2025-03-01 11:00:00", "2025-03-01 11:01:00", " PAGE_VIEW", "u2"),
            (3, "2025-03-01 12:00:00", "2025-03-01 12:09:00", "page_view", "u3"),
            (3, "2025-03-01 12:00:00", "2025-03-01 12:02:00", "page_view", "u3b")]
    df = (spark.createDataFrame(rows, "event_id bigint, event_ts string, ingest_ts string, "
                                      "event_type string, page_url string")
               .withColumn("event_ts", F.col("event_ts").cast("timestamp"))
               .withColumn("ingest_ts", F.col("ingest_ts").cast("timestamp")))
    pv = F.col("event_type") == "page_view"
    got = sorted((r["event_id"], r["page_url"]) for r in clean_events(df, pv).collect())
    want = sorted((r["event_id"], r["page_url"]) for r in clean_events(df).filter(pv).collect())
    assert got == want == [(2, "u2"), (3, "u3b")]


def test_json_objects_are_checked_to_the_end(spark):
    from tidemark.functions.columns import json_object
    from tidemark.session import use_utc

    use_utc(spark)
    good = ['{}', '{"a":1}', ' \t\n{"a":1} ', '{"a":1,"a":2}', '{"a":[1,{"b":null}]}']
    bad = ['', '{"a":1', '{"a":1} trailing', '{"a":1}}', '{"a":1},7', '{"a":1},{"b":2}', '[1]', '7', 'null', None]
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    got = [r[0] for r in df.select(json_object("t").isNotNull()).collect()]
    assert got == [True] * len(good) + [False] * len(bad)
