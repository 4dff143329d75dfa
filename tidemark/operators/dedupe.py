"""Keep-one-row-per-key operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first by ``order`` (ascending, ties broken by order).

    Written as ``row_number() == 1`` so Spark plans a partial group limit
    before the shuffle: each map task already keeps a single row per key, and
    only those survivors cross the network.  Columns a caller never uses are
    pruned from the scan through the window.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
              .filter(F.col("_rn") == 1)
              .drop("_rn"))


def latest_per_key(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """One row per ``keys``: the one with the greatest ``ts``."""
    return first_per_key(df, keys, [F.col(ts).desc()])
