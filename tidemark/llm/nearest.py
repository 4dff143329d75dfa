"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is filed under the leaf it
descends to.  A query walks the tree best bin first: a priority queue always
opens the nearest node met so far, which orders all leaves.  How many leaves
to visit is calibrated: for some queries the true neighbours among all vectors
are found by brute force, and visits widen until the wanted share of them lies
in visited leaves.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import stored
from tidemark.llm.vectors import matrix, usable


@dataclass
class Tree:
    """Inner nodes have child centres; a node without children is a leaf with a number."""

    children: list[Tree] = field(default_factory=list)
    centres: np.ndarray | None = None
    leaf: int = -1


def _nearest_centre(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres * centres).sum(1) - 2 * x @ centres.T).argmin(1)


def fit_tree(sample: np.ndarray, branches: int, leaf_rows: int, seed: int = 0) -> tuple[Tree, int]:
    """Split ``sample`` by k-means until no node has over ``leaf_rows`` rows; (tree, leaves)."""
    rng, leaves = np.random.default_rng(seed), 0

    def grow(x: np.ndarray) -> Tree:
        nonlocal leaves
        distinct = np.unique(x, axis=0) if len(x) > leaf_rows else x[:1]
        if len(distinct) > 1:
            centres = distinct[rng.choice(len(distinct), min(branches, len(distinct)), replace=False)]
            for _ in range(8):
                own = _nearest_centre(x, centres)
                centres = np.array([x[own == k].mean(0) if (own == k).any() else centres[k]
                                    for k in range(len(centres))])
            own = _nearest_centre(x, centres)
            used = np.unique(own)
            if len(used) > 1:
                return Tree([grow(x[own == k]) for k in used], centres[used])
        leaves += 1
        return Tree(leaf=leaves - 1)

    return grow(sample), leaves


def file_vectors(tree: Tree, x: np.ndarray) -> np.ndarray:
    """Leaf number of each row of ``x``."""
    found = np.empty(len(x), np.int32)
    todo = [(tree, np.arange(len(x)))]
    while todo:
        node, rows = todo.pop()
        if not node.children:
            found[rows] = node.leaf
            continue
        own = _nearest_centre(x[rows], node.centres)
        todo += [(child, rows[own == k]) for k, child in enumerate(node.children) if (own == k).any()]
    return found


def visit_order(tree: Tree, query: np.ndarray, visits: int, held: np.ndarray | None = None,
                rows: int = 0) -> list[int]:
    """The first ``visits`` leaves that a best-bin-first walk reaches.

    With the row counts ``held`` of all leaves, the walk goes on until its
    leaves have ``rows`` rows or none is left.
    """
    queue, order, tie, found = [(0.0, 0, tree)], [], 0, 0
    while queue and (len(order) < visits or found < rows):
        _, _, node = heapq.heappop(queue)
        if not node.children:
            order.append(node.leaf)
            found += 0 if held is None else held[node.leaf]
            continue
        far = ((node.centres - query) ** 2).sum(1)
        for distance, child in zip(far.tolist(), node.children):
            tie += 1
            heapq.heappush(queue, (distance, tie, child))
    return order


def nearest_in_block(queries: np.ndarray, query_ids: np.ndarray, x: np.ndarray, ids: np.ndarray,
                     k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query position, row positions, exact distances) of each query's k nearest rows here.

    Equal distances go to the smaller id; a query's own row takes no part.
    """
    norms = (x * x).sum(1)
    for i in range(0, len(queries), 256):
        part = queries[i:i + 256]
        rough = norms - 2 * part @ x.T + (part * part).sum(1)[:, None]
        rough[query_ids[i:i + 256, None] == ids[None, :]] = np.inf
        slack = 1e-9 * (norms.max(initial=0) + (part * part).sum(1))
        kth = np.partition(rough, min(k, len(x)) - 1, axis=1)[:, min(k, len(x)) - 1]
        for q in range(len(part)):
            rows = np.nonzero((rough[q] <= kth[q] + slack[q]) & np.isfinite(rough[q]))[0]
            exact = np.sqrt(((x[rows] - part[q]) ** 2).sum(1))
            best = np.lexsort((ids[rows], exact))[:k]
            yield i + q, rows[best], exact[best]


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _sample(vectors: DataFrame, rows: int, salt: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of up to ``rows`` rows, the same ones in every run."""
    table = vectors.orderBy(F.xxhash64("id", F.lit(salt)), "id").limit(rows).select("id", "vector").toArrow()
    return (table.column("id").to_numpy(),
            matrix(table.column("vector").combine_chunks()) if len(table) else np.empty((0, 1)))


def nearest_neighbours(embeddings: DataFrame, is_query, k: int = 10, recall: float = 0.95,
                       sample_rows: int = 20_000, leaf_rows: int = 64, branches: int = 8,
                       calibration_queries: int = 128, block_rows: int = 8192,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows of each row for which ``is_query`` (a Column) holds.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id and ``score``,
    the Euclidean distance of the original vectors in double precision; equal
    distances go to the smaller id.  A query with fewer than ``k`` other rows
    gets them all.  Vectors that are null, zero, hold null or non-finite
    components or differ in length from the most common one take no part, nor
    do rows without an id.  All rows are indexed; only the tree's centres come
    from a sample of ``sample_rows``, and the visits from ``calibration_queries``
    queries that are compared with all rows.
    """
    rows = embeddings.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                             F.coalesce(is_query, F.lit(False)).alias("query"))
    rows = rows.filter(usable("vector") & F.col("id").isNotNull()).withColumn("dims", F.size("vector"))
    usual = rows.groupBy("dims").count().orderBy(F.desc("count"), "dims").first()
    rows = rows.filter(F.col("dims") == (usual["dims"] if usual else 0)).drop("dims")
    tree, leaves = fit_tree(_sample(rows, sample_rows, "tree")[1], branches, leaf_rows)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                leaf = file_vectors(tree, matrix(batch.column("vector")))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], ["id", "vector", "query", "leaf"])

    indexed = stored(rows.mapInArrow(index, "id bigint, vector array<double>, query boolean, leaf int"),
                     "vector_index")
    probe_ids, probes = _sample(indexed.filter("query"), calibration_queries, "calibration")

    def brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, ids, leaf = matrix(batch.column("vector")), batch.column("id").to_numpy(), batch.column("leaf").to_numpy()
            for q, at, score in nearest_in_block(probes, probe_ids, x, ids, k) if len(ids) else ():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), probe_ids[q])), pa.array(ids[at]), pa.array(score), pa.array(leaf[at])],
                    ["query_id", "id", "score", "leaf"])

    visits = leaves
    if len(probe_ids):
        truth = _top(indexed.mapInArrow(brute_force, "query_id bigint, id bigint, score double, leaf int"), k)
        place = {q: {leaf: n for n, leaf in enumerate(visit_order(tree, v, leaves), 1)}
                 for q, v in zip(probe_ids.tolist(), probes)}
        needed = sorted(place[r["query_id"]][r["leaf"]] for r in truth.select("query_id", "leaf").collect())
        if needed:
            visits = needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))]

    held_rows = np.zeros(leaves, np.int64)
    for row in indexed.groupBy("leaf").agg(F.count_distinct("id").alias("n")).collect():
        held_rows[row["leaf"]] = row["n"]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, query in enumerate(matrix(batch.column("vector")) if len(batch) else ()):
                order = visit_order(tree, query, visits, held_rows, k + 1)
                same = pa.array(np.full(len(order), i))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(same), batch.column("vector").take(same),
                     pa.array(order, pa.int32())], ["id", "vector", "leaf"])

    # A leaf of any size is held in blocks, each row once; its queries stream past every block.
    sizes = indexed.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("blocks"))
    held = indexed.join(sizes, "leaf").select(
        "id", "vector", "leaf", F.pmod(F.xxhash64("id"), F.col("blocks").cast("long")).cast("int").alias("block"),
        F.lit(False).alias("asks"))
    asked = (indexed.filter("query").select("id", "vector").mapInArrow(walk, "id bigint, vector array<double>, leaf int")
                    .join(sizes, "leaf").select("id", "vector", "leaf", F.explode(F.sequence(
                        F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("asks")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, ids, x = None, [], []
        for batch in batches:
            if not len(batch):
                continue
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64)
                             for c in ("leaf", "block", "asks")], axis=1)
            starts = np.concatenate([[0], np.nonzero((keys[1:] != keys[:-1]).any(1))[0] + 1, [len(keys)]])
            for i, j in zip(starts[:-1].tolist(), starts[1:].tolist()):
                if place != tuple(keys[i, :2]):
                    place, ids, x = tuple(keys[i, :2]), [], []
                part_ids = batch.column("id").slice(i, j - i).to_numpy()
                part = matrix(batch.column("vector").slice(i, j - i))
                if not keys[i, 2]:
                    ids.append(part_ids)
                    x.append(part)
                    continue
                ids, x = [np.concatenate(ids)], [np.concatenate(x)]
                found = [(np.full(len(at), part_ids[q]), ids[0][at], score)
                         for q, at, score in nearest_in_block(part, part_ids, x[0], ids[0], k)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                                     ["query_id", "id", "score"])

    key = ["leaf", "block"]
    found = (held.union(asked).repartition(*key).sortWithinPartitions(*key, "asks")
                 .mapInArrow(search, "query_id bigint, id bigint, score double"))
    return _top(found, k).select("query_id", "rank", F.col("id").alias(id_col), "score")
