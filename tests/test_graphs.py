"""Graph jobs against brute-force versions."""

import random
from collections import Counter, defaultdict

from tests.compare import assert_same
from tidemark.operators.graph import triangles_per_edge
from tidemark.plans import graphs, reference_sql
from tidemark.sources.tables import ShopTables


def test_components_match_reference_sql(spark, sf001):
    df = graphs.device_user_components(spark, sf001)
    assert assert_same(df, sf001, reference_sql("device_user_components")) > 0


def test_components_on_hand_built_graph(spark):
    # u1-d1-u2-d2-u3 form one cluster; u4 alone; u5 shares d9 only with itself.
    rows = [(1, "d1"), (2, "d1"), (2, "d2"), (3, "d2"), (4, "d4"), (5, "d9"), (5, "d9"),
            (None, "d1")]
    events = spark.createDataFrame(rows, "user_id bigint, device_id string")
    from tidemark.operators.graph import bipartite_components

    got = {r["user_id"]: r["component"] for r in
           bipartite_components(events, "user_id", "device_id").collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5}


def test_long_chain_and_hub_components(spark):
    from pyspark.sql import functions as F
    from tidemark.operators.graph import connected_components

    chain = spark.range(1200).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    hub = spark.range(2001, 3001).select(F.lit(2000).cast("long").alias("src"), F.col("id").alias("dst"))
    odd = spark.createDataFrame([(5000, 5000), (None, 3), (4, None)], "src bigint, dst bigint")
    got = connected_components(chain.union(hub).union(odd)).groupBy("component").count().collect()
    assert {r["component"]: r["count"] for r in got} == {0: 1201, 2000: 1001}


def _power_iteration(edges, d=0.85, tol=1e-12):
    out = defaultdict(float)
    for a, b, w in edges:
        out[a] += w
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    n = len(nodes)
    r = {v: 1.0 / n for v in nodes}
    while True:
        dangling = sum(r[v] for v in nodes if out[v] == 0)
        new = {v: (1 - d) / n + d * dangling / n for v in nodes}
        for a, b, w in edges:
            new[b] += d * r[a] * w / out[a]
        if max(abs(new[v] - r[v]) for v in nodes) < tol:
            return new
        r = new


def test_pagerank_matches_power_iteration(spark):
    edges = [(1, 2, 3.0), (2, 3, 1.0), (3, 1, 1.0), (1, 3, 1.0), (4, 1, 2.0), (3, 5, 1.0)]
    from tidemark.operators.graph import pagerank

    df = spark.createDataFrame(edges, "src bigint, dst bigint, weight double")
    got = {r["vertex"]: r["score"] for r in pagerank(df, tol=1e-12).collect()}
    want = _power_iteration(edges)
    assert set(got) == set(want)
    for v in want:
        assert abs(got[v] - want[v]) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_coview_rank_sums_to_one_and_covers_edge_products(spark, sf001):
    df = graphs.product_coview_rank(spark, sf001)
    rows = df.collect()
    assert len(rows) > 0
    assert abs(sum(r["score"] for r in rows) - 1.0) < 1e-6
    assert len({r["product_id"] for r in rows}) == len(rows)


def test_coview_edges_match_plain_lag(spark, sf001):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from tidemark.plans.common import clean_events

    ev = clean_events(ShopTables(spark, sf001).web_events)
    got = graphs.coview_edges(ev)
    v = ev.filter((F.col("event_type") == "page_view") & F.col("user_id").isNotNull()
                  & F.col("product_id").isNotNull())
    w = Window.partitionBy("user_id").orderBy("event_ts", "event_id")
    v = (v.withColumn("pp", F.lag("product_id").over(w)).withColumn("pt", F.lag("event_ts").over(w))
          .filter(F.col("pp").isNotNull() & (F.col("pp") != F.col("product_id"))
                  & (F.unix_micros("event_ts") - F.unix_micros("pt") <= 1800 * 1_000_000)))
    want = v.groupBy(F.col("pp").alias("src"), F.col("product_id").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight"))
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0


def test_triangles_match_brute_force_with_a_hub(spark):
    rng = random.Random(5)
    edges = {tuple(sorted(rng.sample(range(40), 2))) for _ in range(160)} | {(v, 99) for v in range(40)}
    near = defaultdict(set)
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    got = triangles_per_edge(spark.createDataFrame(sorted(edges), "a bigint, b bigint")).collect()
    assert {(r["a"], r["b"]): (r["n_a"], r["n_b"], r["triangles"]) for r in got} == {
        (a, b): (len(near[a]), len(near[b]), len(near[a] & near[b])) for a, b in edges}
    assert len(got) == len(edges)


def test_browsing_groups_find_planted_groups(spark):
    # Made-up views: ten groups of eight products, a best-seller seen with all of them, and chance pairs.
    rng = random.Random(6)
    views = Counter()
    for _ in range(6000):
        group = rng.randrange(10)
        a, b = rng.sample(range(group * 8, group * 8 + 8), 2)
        other = rng.random()
        views[(a, 1000) if other < 0.15 else (a, rng.randrange(80)) if other < 0.25 else (a, b)] += 1
    rows = [(a, b, n) for (a, b), n in views.items() if a != b]
    got = graphs.browsing_groups(spark.createDataFrame(rows, "src bigint, dst bigint, weight bigint")).collect()
    assert {r["product_id"]: r["group_id"] for r in got} == {p: p // 8 * 8 for p in range(80)}


def test_product_groups_list_the_catalogue_once(spark, sf001):
    rows = graphs.product_groups(spark, sf001).collect()
    assert len(rows) == len({r["product_id"] for r in rows}) == ShopTables(spark, sf001).products.count()
    sizes = Counter(r["group_id"] for r in rows if r["group_id"] is not None)
    assert all(r["n_products"] == sizes[r["group_id"]] for r in rows if r["group_id"] is not None)
