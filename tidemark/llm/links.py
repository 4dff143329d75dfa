"""Spanning links inside groups of similar items, in tasks of bounded size.

A similarity join that only needs connected groups does not have to emit every
similar pair: inside any block of rows, a spanning forest of the similarity
graph keeps the same groups with fewer links than rows.  Groups of any size are
cut into blocks, and every two blocks of a group meet in one task, so no pair
is missed and no task sees more than two blocks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def block_pairs(df: DataFrame, size: str, item: Column, block_rows: int) -> DataFrame:
    """Copy each row of a group to every pair of blocks that its own block is part of.

    ``size`` names the column with the row count of the row's group.  Adds
    ``block_a`` <= ``block_b``; a group of up to ``block_rows`` rows has the
    single pair (0, 0), one of k blocks sends each row to k pairs.
    """
    blocks = F.ceil(F.col(size) / F.lit(block_rows)).cast("int")
    own = F.pmod(F.xxhash64(item, F.lit("block")), blocks.cast("long")).cast("int")
    return (df.withColumn("_own", own)
              .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
              .withColumn("block_a", F.least("_own", "_other"))
              .withColumn("block_b", F.greatest("_own", "_other"))
              .drop("_own", "_other"))


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the ends of all links (a[i], b[i]) one label, the smallest position, in place."""
    while len(a):
        la, lb = labels[a], labels[b]
        open_ = la != lb
        if not open_.any():
            return
        a, b, la, lb = a[open_], b[open_], la[open_], lb[open_]
        low, high = np.minimum(la, lb), np.maximum(la, lb)
        np.minimum.at(labels, high, low)
        while True:
            up = labels[labels]
            if np.array_equal(up, labels):
                break
            labels[:] = up


def spanning_links(n: int, similar: Callable[[int, int], np.ndarray],
                   cells: int = 1 << 22, rows: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Links (position, smallest position of its group) of ``n`` items.

    ``similar(i, j)`` returns the boolean matrix of rows i..j against all n
    items; at most ``cells`` entries are asked for at a time.  With ``rows``,
    only so many first items are compared with all.
    """
    labels, rows = np.arange(n), n if rows is None else rows
    step = max(1, cells // max(1, n))
    for i in range(0, rows, step):
        j = min(rows, i + step)
        new = similar(i, j) & (labels[i:j, None] != labels[None, :])
        a, b = np.nonzero(new)
        merge_labels(labels, a + i, b)
    found = np.nonzero(labels != np.arange(n))[0]
    return found, labels[found]
