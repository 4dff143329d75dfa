"""Sums along a linked list that no single machine holds.

The list is contracted in rounds: elements whose random priority is higher
than that of both neighbours leave together, about a third of what remains,
and hand their weights to their predecessor.  Once few are left, they are
summed in one task; then the rounds are undone in reverse, each with one join.
All rounds together move a few times the list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import stored


def _sums_in_one_task(state: DataFrame, weights: list[str]) -> DataFrame:
    """Suffix sums of a list short enough for one task, by pointer jumping."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), schema)
        ids = table.column("id").to_numpy()
        order = np.argsort(ids)
        following = table.column("next").fill_null(-1).to_numpy()
        # One more element, with no weight, stands behind the last and points to itself.
        at = np.append(np.where(following < 0, len(ids), order[np.searchsorted(
            ids, following, sorter=order).clip(0, max(0, len(ids) - 1))] if len(ids) else following), len(ids))
        sums = np.array([np.append(table.column(w).to_numpy(), 0) for w in weights])
        while (at != len(ids)).any():
            sums = sums + sums[:, at]
            at = at[at]
        yield pa.RecordBatch.from_arrays([pa.array(ids), *[pa.array(s[:-1]) for s in sums]], ["id", *weights])

    schema = pa.schema([(c, pa.int64()) for c in ("id", "next", *weights)])
    types = ", ".join(f"{c} bigint" for c in ("id", *weights))
    return state.select("id", "next", *weights).repartition(1).mapInArrow(run, types)


def suffix_sums(links: DataFrame, weights: list[str], local_rows: int = 1 << 16) -> DataFrame:
    """For every element, the sums of ``weights`` from it to the end of its list.

    ``links`` has one row per element: ``id`` (unique, not negative), ``next``
    (null at the end of a list) and the weights, all long.  Several lists may
    be given at once.  Returns ``id`` and the sums under the weights' names.  Up to ``local_rows``
    elements are summed in one task; an empty table gives no rows.
    """
    names, weights = weights, [f"w{i}" for i in range(len(weights))]
    links = links.select("id", "next", *[F.col(name).alias(w) for name, w in zip(names, weights)])
    ahead = links.filter(F.col("next").isNotNull()).select(F.col("next").alias("id"), F.col("id").alias("prev"))
    blank = [F.lit(0).cast("long").alias(w) for w in weights]
    none = F.lit(None).cast("long")
    state = (links.select("id", "next", none.alias("prev"), *weights)
                  .union(ahead.select("id", none, "prev", *blank))
                  .groupBy("id").agg(F.max("next").alias("next"), F.max("prev").alias("prev"),
                                     *[F.sum(w).alias(w) for w in weights]))
    rounds: list[DataFrame] = []
    while True:
        def priority(element: str):
            return F.xxhash64(F.lit(len(rounds)), element)

        leaves = F.coalesce((priority("id") > priority("prev")) & (priority("id") > priority("next"))
                            & F.col("prev").isNotNull() & F.col("next").isNotNull(), F.lit(False))
        state = stored(state.withColumn("leaves", leaves), "list_round")
        if state.count() <= local_rows:
            break
        rounds.append(state)
        gone = state.filter("leaves")
        bridged = (state.filter("not leaves").select("id", "next", "prev", *weights, none.alias("new_next"),
                                                     none.alias("new_prev"))
                        .union(gone.select("prev", none, none, *weights, "next", none))
                        .union(gone.select("next", none, none, *blank, none, "prev")))
        state = bridged.groupBy("id").agg(
            F.coalesce(F.max("new_next"), F.max("next")).alias("next"),
            F.coalesce(F.max("new_prev"), F.max("prev")).alias("prev"), *[F.sum(w).alias(w) for w in weights])
    sums = _sums_in_one_task(state, weights)
    for state in reversed(rounds):
        known = sums.select(F.col("id").alias("known"), *[F.col(w).alias(f"known_{w}") for w in weights])
        at = F.when(F.col("leaves"), F.col("next")).otherwise(F.col("id"))
        sums = state.withColumn("known", at).join(known, "known").select(
            "id", *[(F.col(f"known_{w}") + F.when(F.col("leaves"), F.col(w)).otherwise(0)).alias(w) for w in weights])
    return sums.toDF("id", *names)
