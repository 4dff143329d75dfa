"""Graph jobs over the clickstream: identity clusters, product co-view ranking and browsing groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.graph import (bipartite_components, connected_components, pagerank, triangles_per_edge,
                                      with_previous)
from tidemark.plans.common import clean_events
from tidemark.sources.tables import ShopTables


def device_user_components(spark: SparkSession, base: str) -> DataFrame:
    """Identity clusters: user accounts linked through shared devices (connected components).

    Every stored row with a user counts, repeats included (they add no edge).
    """
    t = ShopTables(spark, base)
    pairs = t.web_events.filter(F.col("user_id").isNotNull()).select("user_id", "device_id")
    labels = bipartite_components(pairs, "user_id", "device_id")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        "user_id", F.col("component").alias("cluster_id"), "cluster_size")


def coview_edges(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Weighted edges a→b between consecutive product views of a user at most ``gap_seconds`` apart."""
    views = (events.filter((F.col("event_type") == "page_view") & F.col("user_id").isNotNull()
                           & F.col("product_id").isNotNull())
                   .select("user_id", "event_ts", "event_id", "product_id"))
    x = with_previous(views, "user_id", "event_ts", "event_id", ["product_id"])
    gap = F.unix_micros("event_ts") - F.unix_micros("prev_event_ts")
    return (x.filter(F.col("prev_product_id").isNotNull()
                     & (F.col("prev_product_id") != F.col("product_id"))
                     & (gap <= gap_seconds * 1_000_000))
             .groupBy(F.col("prev_product_id").alias("src"), F.col("product_id").alias("dst"))
             .agg(F.count(F.lit(1)).alias("weight")))


def product_coview_rank(spark: SparkSession, base: str) -> DataFrame:
    """PageRank of products over the consecutive-view graph (damping 0.85, to 1e-9)."""
    t = ShopTables(spark, base)
    edges = coview_edges(clean_events(t.web_events))
    ranks = pagerank(edges, damping=0.85, tol=1e-9)
    return ranks.select(F.col("vertex").alias("product_id"), "score")


def browsing_groups(coviews: DataFrame, min_views: int = 2, min_lift: float = 2.0, overlap: float = 0.5) -> DataFrame:
    """(product_id, group_id): products that are viewed together and share most of what they are viewed with.

    ``coviews`` are the edges of :func:`coview_edges`; their direction does not
    matter.  Two products are linked if they follow each other at least
    ``min_views`` times and ``min_lift`` times as often as their popularity
    explains, so a best-seller is not linked to everything.  A link ties its
    products into one group if they have a neighbour in common and the
    neighbourhoods (each with its own product) overlap by ``overlap`` or more,
    by cosine.  The group's id is its smallest product.
    """
    pairs = (coviews.groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
                    .agg(F.sum("weight").alias("_n")).checkpoint())
    views = (pairs.select(F.col("a").alias("_p"), "_n").union(pairs.select("b", "_n"))
                  .groupBy("_p").agg(F.sum("_n").alias("_views")).checkpoint())
    total = views.agg(F.sum("_views").alias("_total"))
    expected = F.col("_va") * F.col("_vb") / F.col("_total")
    links = (pairs.filter(F.col("_n") >= min_views)
                  .join(views.select(F.col("_p").alias("a"), F.col("_views").cast("double").alias("_va")), "a")
                  .join(views.select(F.col("_p").alias("b"), F.col("_views").cast("double").alias("_vb")), "b")
                  .crossJoin(F.broadcast(total)).filter(F.col("_n") >= min_lift * expected).select("a", "b"))
    shared = (F.col("triangles") + 2) / F.sqrt((F.col("n_a") + 1.0) * (F.col("n_b") + 1.0))
    ties = triangles_per_edge(links).filter((F.col("triangles") > 0) & (shared >= overlap))
    return connected_components(ties, "a", "b").select(
        F.col("vertex").alias("product_id"), F.col("component").alias("group_id"))


def product_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every catalogue product with its browsing group, the group's size and its most common category.

    Products that belong to no group have nulls there.
    """
    t = ShopTables(spark, base)
    groups = browsing_groups(coview_edges(clean_events(t.web_events))).checkpoint()
    products = t.products.select("product_id", "product_name", "category").join(groups, "product_id", "left")
    about = (products.filter("group_id is not null").groupBy("group_id")
                     .agg(F.count(F.lit(1)).alias("n_products"), F.mode("category", True).alias("group_category")))
    return products.join(about, "group_id", "left").select(
        "product_id", "product_name", "group_id", "n_products", "group_category")
