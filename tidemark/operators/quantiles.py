"""Exact nearest-rank percentiles per group without collecting a group in one task.

``percentile_disc`` or ``row_number() over (partition by group order by x)``
both gather a whole group in one place.  Here equal values are counted first,
so a value that millions of rows share is one row.  The distinct values are
then range-partitioned by (group, value), which splits a huge group over many
tasks, and the totals of the partitions before it give each value its ranks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root


def nearest_rank(df: DataFrame, groups: Sequence[str], value: str,
                 probs: Mapping[str, float]) -> DataFrame:
    """Per group: ``n`` and, for each ``name -> p``, the nearest-rank percentile.

    The p-percentile is the smallest value with at least a share p of the
    group's values at or below it, i.e. the value of rank ceil(p·n).
    Null values are ignored; groups are those with at least one value.
    """
    checkpoint_root(df.sparkSession)
    groups = list(groups)
    counts = (df.filter(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_c")))
    # Both branches below must see the same partitions, so these are written once.
    ranged = (counts.repartitionByRange(*groups, value)
                    .withColumn("_pid", F.spark_partition_id()).checkpoint())

    by_group = Window.partitionBy(*groups)
    earlier = by_group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("_pid", *groups).agg(F.sum("_c").alias("_cnt")).select(
        F.col("_pid").alias("_part"), *[F.col(g).alias(f"_of_{g}") for g in groups],
        F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_cnt").over(by_group).alias("_n"))
    same = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"_of_{g}")) for g in groups],
                  F.col("_pid") == F.col("_part"))

    up_to = Window.partitionBy("_pid", *groups).orderBy(value)
    last = F.col("_before") + F.col("_upto")
    ranked = ranged.withColumn("_upto", F.sum("_c").over(up_to)).join(parts, same)

    def at(p: float) -> F.Column:
        rank = F.greatest(F.lit(1), F.ceil(F.lit(float(p)) * F.col("_n")))
        return F.max(F.when((rank > last - F.col("_c")) & (rank <= last), F.col(value)))

    return ranked.groupBy(*groups).agg(F.max("_n").alias("n"), *[at(p).alias(name) for name, p in probs.items()])
