"""Near-duplicate embeddings by an exact metric range join.

Unit vectors of one label are cut into cells around pivots, the centres of
clusters in a bounded sample; a vector lives in the cell of its nearest pivot.
By the triangle inequality, a partner within the radius that lives in another
cell is only possible if the vector is at most the radius away from the plane
between the two pivots, and at most the radius farther from the other pivot than
that cell's farthest resident; there, and only there, the vector visits.  Each
cell then joins on its own: residents are compared with all its vectors, so
every vector finds all its partners in its home cell.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.links import block_pairs, spanning_links
from tidemark.llm.tables import stored
from tidemark.llm.vectors import matrix, usable
from tidemark.operators.graph import connected_components

MAX_PIVOTS = 1024
PIVOT_SAMPLE = 16


def _centres(sample: np.ndarray, pivots: int) -> np.ndarray:
    """Unit centres of up to ``pivots`` clusters of unit vectors, by a few rounds of k-means."""
    centre = sample[:pivots]
    for _ in range(6):
        own = (sample @ centre.T).argmax(1)
        order = np.argsort(own, kind="stable")
        used, first = np.unique(own[order], return_index=True)
        sums = np.add.reduceat(sample[order], first)
        norm = np.linalg.norm(sums, axis=1, keepdims=True)
        centre = centre.copy()
        centre[used] = np.where(norm > 1e-9, sums / np.maximum(norm, 1e-9), centre[used])
    return centre


def _pivots(vectors: DataFrame, cell_rows: int) -> dict[tuple, np.ndarray]:
    """Up to MAX_PIVOTS pivots in all, by (label, dims), for labels larger than a cell.

    They come from up to PIVOT_SAMPLE vectors for each, the same ones in every run.
    """
    sizes = vectors.groupBy("label", "dims").agg(F.count(F.lit(1)).alias("_n")).filter(
        F.col("_n") > cell_rows)
    slices = F.ceil(F.col("_n") / cell_rows)
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) * F.col("_n")
    order = Window.partitionBy("label", "dims").orderBy(F.xxhash64("id"), "id")
    # Only about twice the sample is ranked, however large a label is.
    picked = (vectors.select("label", "dims", "id").join(sizes, ["label", "dims"])
                     .filter(draw <= 2 * PIVOT_SAMPLE * F.least(slices, F.lit(MAX_PIVOTS)) * (1 << 30))
                     .withColumn("_r", F.row_number().over(order))
                     .filter(F.col("_r") <= PIVOT_SAMPLE * F.least(slices, F.lit(MAX_PIVOTS)))
                     .orderBy("_r", "label", "dims").limit(PIVOT_SAMPLE * MAX_PIVOTS))
    found: dict[tuple, list] = {}
    for row in vectors.join(picked.select("id", "_r"), "id").orderBy("_r").select("label", "dims", "unit").collect():
        found.setdefault((row["label"], row["dims"]), []).append(row["unit"])
    return {k: _centres(np.array(v), -(-len(v) // PIVOT_SAMPLE)) for k, v in found.items() if len(v) > PIVOT_SAMPLE}


def _cells(unit: np.ndarray, pivots: np.ndarray | None, radii: np.ndarray | None,
           threshold: float) -> tuple[np.ndarray, ...]:
    """(row, cell, is home) for each cell that a unit vector belongs to.

    ``radii`` are the distances of each pivot to its farthest resident, -1 for none.
    """
    n = len(unit)
    if pivots is None:
        return np.arange(n), np.zeros(n, np.int32), np.ones(n, bool)
    near = unit @ pivots.T
    home = near.argmax(1)
    apart = np.linalg.norm(pivots[home][:, None, :] - pivots[None, :, :], axis=2)
    to_plane = (near[np.arange(n), home][:, None] - near) / np.maximum(apart, 1e-12)
    to_pivot = np.sqrt(np.maximum(0, 2 - 2 * near))
    visits = ((to_plane <= math.sqrt(1 - threshold * threshold) + 1e-9)
              & (to_pivot <= radii + math.sqrt(2 - 2 * threshold) + 1e-6) & (radii >= 0))
    visits[np.arange(n), home] = True
    row, cell = np.nonzero(visits)
    return row, cell.astype(np.int32), cell == home[row]


def _radii(vectors: DataFrame, pivots: dict[tuple, np.ndarray]) -> dict[tuple, np.ndarray]:
    """Distance of each pivot to the farthest vector that lives in its cell; -1 for an empty cell."""
    keys = list(pivots)
    found = {k: np.full(len(p), -1.0) for k, p in pivots.items()}
    if not keys:
        return found

    def farthest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = {k: np.full(len(p), -1.0) for k, p in pivots.items()}
        for batch in batches:
            for key, part in _by_label(batch):
                if key in pivots:
                    near = matrix(part.column("unit")) @ pivots[key].T
                    np.maximum.at(most[key], near.argmax(1), np.sqrt(np.maximum(0, 2 - 2 * near.max(1))))
        for i, key in enumerate(keys):
            cells = np.nonzero(most[key] >= 0)[0]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(cells), i)), pa.array(cells), pa.array(most[key][cells])],
                                             ["label", "cell", "radius"])

    seen = vectors.select("label", "dims", "unit").mapInArrow(farthest, "label bigint, cell bigint, radius double")
    for row in seen.groupBy("label", "cell").agg(F.max("radius").alias("radius")).collect():
        found[keys[row["label"]]][row["cell"]] = row["radius"]
    return found


def _by_label(batch: pa.RecordBatch) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """The rows of a batch by (label, dims)."""
    labels = np.array(batch.column("label").to_pylist(), object)
    dims = batch.column("dims").to_numpy()
    for label, d in set(zip(labels, dims)):
        yield (label, d), batch.filter(pa.array((labels == label) & (dims == d)))


def near_duplicate_vectors(embeddings: DataFrame, threshold: float, cell_rows: int = 4096,
                           id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label") -> DataFrame:
    """Link vectors of equal label with a cosine of at least ``threshold``.

    Returns one row per input row: the id, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id reachable by links, its own
    included) and ``kept`` (whether that is its own id).  Rows without a label,
    and vectors that are null, zero or hold null or non-finite components, link
    with nothing; so do vectors of different length.  Equal vectors are joined
    once and counted with their copies, repeated rows too.  Other columns are
    ignored; an empty table gives no rows.  ``threshold`` must be above 0.
    """
    rows = embeddings.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                             F.col(vector_col).cast("array<double>").alias("vector"))
    joins = usable("vector") & F.col("label").isNotNull() & F.col("id").isNotNull()
    alone = rows.filter(~joins).select("id", F.lit(0).cast("long").alias("n_links"),
                                       F.col("id").alias("component_id"))
    rows = rows.filter(joins)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    classes = (rows.groupBy("label", "vector")
                   .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
                   .withColumn("dims", F.size("vector"))
                   .withColumn("unit", F.zip_with("vector", F.array_repeat(norm, F.size("vector")), lambda x, n: x / n)))
    classes = stored(classes, "vector_classes")
    pivots = _pivots(classes, cell_rows)
    radii = _radii(classes, pivots)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, part in _by_label(batch):
                row, cell, home = _cells(matrix(part.column("unit")), pivots.get(key), radii.get(key), threshold)
                yield pa.RecordBatch.from_arrays(
                    [*part.take(pa.array(row)).columns, pa.array(cell), pa.array(home)],
                    [*part.schema.names, "cell", "home"])

    source = classes.select("label", "dims", "id", "copies", "unit")
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in source.schema)
    placed = stored(source.mapInArrow(place, f"{types}, cell int, home boolean"), "vector_cells")
    cell_key = ["label", "dims", "cell"]
    sizes = placed.groupBy(*cell_key).agg(F.count(F.lit(1)).alias("members"))
    half = max(1, cell_rows // 2)
    blocks = F.ceil(F.col("members") / half)
    members = block_pairs(placed.join(sizes, cell_key), "members", F.col("id"), half).withColumn(
        "block", F.pmod(F.xxhash64("id", F.lit("block")), blocks.cast("long")).cast("int"))

    def join_cell(table: pa.Table) -> pa.Table:
        table = table.sort_by([("home", "descending")]).combine_chunks()
        unit = matrix(table.column("unit").combine_chunks())
        ids, copies, block, home = (table.column(c).to_numpy() for c in ("id", "copies", "block", "home"))
        one_block = table.column("block_a")[0] == table.column("block_b")[0]
        links = np.zeros(len(ids), np.int64)

        def similar(i: int, j: int) -> np.ndarray:
            near = unit[i:j] @ unit.T >= threshold
            near[np.arange(j - i), np.arange(i, j)] = False
            across = near if one_block else near & (block[i:j, None] != block[None, :])
            links[i:j] = across @ copies
            return near

        at, low = spanning_links(len(ids), similar, rows=int(home.sum()))
        root = ids.copy()
        root[at] = ids[low]
        return pa.table({"id": ids, "links": np.where(home, links, 0), "root": root})

    found = stored(members.groupBy(*cell_key, "block_a", "block_b").applyInArrow(
        join_cell, "id bigint, links bigint, root bigint"), "vector_links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.filter("id != root").select("id", "root").distinct(), "id", "root")
    named = (classes.join(counts, "id").join(groups.withColumnRenamed("vertex", "id"), "id", "left")
                    .select("label", "vector", (F.col("links") + F.col("copies") - 1).alias("n_links"),
                            F.coalesce("component", "id").alias("component_id")))
    # Sorting evaluates the vectors of two rows at each comparison; with their hash first, it rarely gets that far.
    by_hash = F.xxhash64("label", "vector")
    linked = (rows.withColumn("_hash", by_hash).join(named.withColumn("_hash", by_hash), ["_hash", "label", "vector"])
                  .select("id", "n_links", "component_id"))
    return linked.union(alone).select(
        F.col("id").alias(id_col), "n_links", "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
