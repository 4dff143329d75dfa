"""How the shopper base of each segment changes from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import month_start
from tidemark.sources.tables import ShopTables

MOVES = ("joined", "moved_in", "moved_out")


def monthly_moves(versions: DataFrame) -> DataFrame:
    """(month, segment, joined, moved_in, moved_out) for months in which a segment changed.

    Only the last version that a shopper has in a month decides where they
    are at its end, so versions shrink to those before they are ordered.
    """
    ends = (versions.groupBy("shopper_id", month_start("updated_ts").alias("month"))
                    .agg(F.max(F.struct("updated_ts", F.coalesce("segment", F.lit("unknown")).alias("segment")))
                          .alias("_last")))
    before = F.lag("_last.segment").over(Window.partitionBy("shopper_id").orderBy("month"))
    now = F.col("_last.segment")

    def move(segment: F.Column, kind: str) -> F.Column:
        return F.struct(segment.alias("segment"), *[F.lit(int(kind == name)).alias(name) for name in MOVES])

    moves = F.when(F.col("_before").isNull(), F.array(move(now, "joined"))).when(
        F.col("_before") != now, F.array(move(now, "moved_in"), move(F.col("_before"), "moved_out")))
    return (ends.withColumn("_before", before).select("month", F.inline(moves))
                .groupBy("month", "segment").agg(*[F.sum(name).alias(name) for name in MOVES]))


def shopper_base_movements(spark: SparkSession, base: str) -> DataFrame:
    """Per month and segment: shoppers at the start, joined, moved in, moved out, and at the end.

    Months without any change are listed as well while the segment has shoppers.
    """
    versions = ShopTables(spark, base).shoppers.select("shopper_id", "segment", "updated_ts")
    moves = monthly_moves(versions).checkpoint()
    last = versions.agg(month_start(F.max("updated_ts")).alias("_until"))
    months = (moves.groupBy("segment").agg(F.min("month").alias("_from")).crossJoin(F.broadcast(last))
                   .select("segment", F.explode(F.sequence("_from", "_until", F.expr("interval 1 month"))).alias("month")))
    net = F.col("joined") + F.col("moved_in") - F.col("moved_out")
    so_far = Window.partitionBy("segment").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (months.join(moves, ["segment", "month"], "left").fillna(0, list(MOVES))
                  .withColumn("closing", F.sum(net).over(so_far)).withColumn("opening", F.col("closing") - net)
                  .filter("opening > 0 or closing > 0")
                  .select("month", "segment", "opening", *MOVES, "closing"))
