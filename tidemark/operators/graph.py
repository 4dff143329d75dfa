"""Iterative graph algorithms as DataFrame loops.

Each iteration is a join plus an aggregation (combined map-side, so hub
vertices do not concentrate in one task), and the state is checkpointed to
the shared checkpoint folder after every step, so lineage stays short and a
lost executor only costs the current step.  Only scalars (a changed-count or
a maximum) reach the driver.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Connected components of an undirected graph, labelled by their smallest vertex.

    Returns (vertex, component) for every vertex that has an edge to another
    vertex; null ends and loops are ignored.  Each pass re-attaches neighbours
    to the smallest vertex that either end knows (large star), then to the
    smallest parent of each vertex (small star), so that distances shrink by a
    constant factor per pass and long chains need few passes.  It ends when a
    pass changes nothing.  A hub costs no more than its edges: minima are
    combined before the shuffle and the joins may be split by key.
    """
    checkpoint_root(edges.sparkSession)
    a, b = F.col(src), F.col(dst)
    state = (edges.filter(a != b)
                  .select(F.greatest(a, b).alias("vertex"), F.least(a, b).alias("parent"))
                  .distinct().checkpoint())
    seen = None
    while True:
        mark = state.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("vertex", "parent"))).first()
        if mark == seen:
            return state.select("vertex", F.col("parent").alias("component")).union(
                state.select("parent", "parent").distinct())
        seen = mark
        ends = state.union(state.select("parent", "vertex"))
        lowest = ends.groupBy(F.col("vertex").alias("parent")).agg(F.min("parent").alias("_low"))
        large = (state.join(lowest.hint("merge"), "parent")
                      .select("vertex", F.least("parent", "_low").alias("parent")).distinct())
        lowest = large.groupBy("vertex").agg(F.min("parent").alias("_low"))
        state = (large.join(lowest.hint("merge"), "vertex").filter(F.col("parent") != F.col("_low"))
                      .select(F.col("parent").alias("vertex"), F.col("_low").alias("parent"))
                      .union(lowest).distinct().checkpoint())


def bipartite_components(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """Connected components of a bipartite graph, labelled by the smallest ``left`` id.

    ``pairs`` holds (left, right) edges.  Returns one row per ``left`` vertex:
    ``left`` and ``component``.  The ``left`` vertices that share a ``right``
    vertex are tied to the smallest of them, which keeps the components.
    """
    checkpoint_root(pairs.sparkSession)
    edges = pairs.select(left, right).filter(
        F.col(left).isNotNull() & F.col(right).isNotNull()).distinct().checkpoint()
    smallest = edges.groupBy(right).agg(F.min(left).alias("_first"))
    labels = connected_components(edges.join(smallest.hint("merge"), right), left, "_first")
    return (edges.select(left).distinct()
                 .join(labels.withColumnRenamed("vertex", left).hint("merge"), left, "left")
                 .select(left, F.coalesce("component", left).alias("component")))


def triangles_per_edge(edges: DataFrame) -> DataFrame:
    """(a, b, n_a, n_b, triangles) for every edge a < b: the ends' neighbours, and how many they share.

    ``edges`` holds distinct (a, b) with a < b.  Each triangle is found once,
    from its corner with the fewest neighbours.  Seen from there, no vertex has
    more than about the root of twice all edges left to pair, so a hub forms no pairs.
    """
    ends = edges.select("a", "b").union(edges.select("b", "a"))
    degree = ends.groupBy("a").agg(F.count(F.lit(1)).alias("n_a"))
    sized = (edges.join(degree, "a").join(degree.select(F.col("a").alias("b"), F.col("n_a").alias("n_b")), "b")
                  .select("a", "b", "n_a", "n_b").checkpoint())
    first, second = (F.struct(F.col(n).alias("n"), F.col(v).alias("id")) for n, v in (("n_a", "a"), ("n_b", "b")))
    upward = sized.select(F.least(first, second)["id"].alias("low"), F.greatest(first, second).alias("high"))
    wedges = (upward.join(upward.withColumnRenamed("high", "top"), "low").filter(F.col("high") < F.col("top"))
                    .select("low", F.col("high")["id"].alias("mid"), F.col("top")["id"].alias("top")))
    closed = wedges.join(upward.select(F.col("low").alias("mid"), F.col("high")["id"].alias("top")), ["mid", "top"])
    sides = [F.struct(F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
             for x, y in (("low", "mid"), ("low", "top"), ("mid", "top"))]
    counts = closed.select(F.inline(F.array(*sides))).groupBy("a", "b").agg(F.count(F.lit(1)).alias("triangles"))
    return sized.join(counts, ["a", "b"], "left").fillna(0, ["triangles"])


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight",
             damping: float = 0.85, tol: float = 1e-9, check_every: int = 4) -> DataFrame:
    """Weighted PageRank over the vertices that appear in ``edges``.

    Out-going weights are normalised per source; the rank held by vertices
    without out-edges (dangling mass) is spread evenly over all vertices.
    Iterates until no score changes by more than ``tol`` between two
    consecutive steps (checked every ``check_every`` steps).  Returns
    (vertex, score) with scores summing to 1.
    """
    checkpoint_root(edges.sparkSession)
    totals = edges.groupBy(src).agg(F.sum(weight).alias("_total"))
    e = (edges.groupBy(src, dst).agg(F.sum(weight).alias("_w")).join(totals, src)
              .select(src, dst, (F.col("_w") / F.col("_total")).alias("_w")).checkpoint())
    vertices = (e.select(F.col(src).alias("vertex"))
                 .union(e.select(F.col(dst).alias("vertex"))).distinct())
    out_degree = e.select(F.col(src).alias("vertex")).distinct().withColumn("_has_out", F.lit(True))
    vertices = vertices.join(out_degree, "vertex", "left").checkpoint()
    n = vertices.count()
    if n == 0:
        return vertices.select("vertex", F.lit(0.0).alias("score"))
    ranks = vertices.select("vertex", "_has_out", F.lit(1.0 / n).alias("score")).checkpoint()
    base = (1.0 - damping) / n
    for step in count(1):
        contrib = (e.join(ranks.select(F.col("vertex").alias(src), "score"), src)
                    .groupBy(F.col(dst).alias("vertex"))
                    .agg(F.sum(F.col("score") * F.col("_w")).alias("_in")))
        dangling = ranks.filter(F.col("_has_out").isNull()).agg(
            F.coalesce(F.sum("score"), F.lit(0.0)).alias("_d"))
        new = (ranks.join(contrib, "vertex", "left").crossJoin(F.broadcast(dangling))
                    .select("vertex", "_has_out",
                            (F.lit(base) + damping * (F.coalesce("_in", F.lit(0.0))
                                                      + F.col("_d") / n)).alias("score"),
                            F.abs(F.col("score") - (F.lit(base) + damping * (
                                F.coalesce("_in", F.lit(0.0)) + F.col("_d") / n))).alias("_delta"))
                    .checkpoint())
        ranks = new.drop("_delta")
        if step % check_every == 0:
            delta = new.agg(F.max("_delta")).collect()[0][0]
            if delta is not None and delta <= tol:
                return ranks.select("vertex", "score")


def with_previous(df: DataFrame, key: str, ts: str, tiebreak: str, payload: list[str],
                  bucket_seconds: int = 3600) -> DataFrame:
    """Add ``prev_<col>`` for the previous row of the same ``key`` in (ts, tiebreak) order.

    Like ``lag`` over ``partition by key``, but the ordering window runs per
    (key, time bucket); the first row of a bucket takes its predecessor from
    a one-row-per-bucket summary.  A hot key is thus spread over its buckets.
    """
    bucket = bucket_seconds * 1_000_000
    x = df.withColumn("_b", F.floor(F.unix_micros(ts) / F.lit(bucket)).cast("long"))
    w = Window.partitionBy(key, "_b").orderBy(ts, tiebreak)
    cols = [ts, tiebreak, *payload]
    for c in cols:
        x = x.withColumn(f"_in_{c}", F.lag(c).over(w))
    last = (x.groupBy(key, "_b")
             .agg(F.max(F.struct(*cols)).alias("_last")))
    last = last.withColumn("_prev_last", F.lag("_last").over(Window.partitionBy(key).orderBy("_b")))
    x = x.join(last.select(key, "_b", "_prev_last"), [key, "_b"])
    first_in_bucket = F.col(f"_in_{tiebreak}").isNull()
    for c in cols:
        x = x.withColumn(f"prev_{c}", F.when(first_in_bucket, F.col(f"_prev_last.{c}"))
                         .otherwise(F.col(f"_in_{c}")))
    return x.drop("_b", "_prev_last", *[f"_in_{c}" for c in cols])
