"""Cleaned views of the raw tables that most jobs start from.

The rules here are the shop's single definition of a counted sale, a clean
clickstream event and a shopper's current version, so every report agrees.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import line_revenue, norm_lower
from tidemark.operators.dedupe import first_per_key, latest_per_key

# Dimensions at or under this many rows are broadcast to every task.
BROADCAST_ROW_LIMIT = 100_000


def orders_by_id(orders: DataFrame, cols: Sequence[str] = ()) -> DataFrame:
    """One row per order_id with ``cols`` (repeated deliveries are copies).

    The shuffle by order_id this implies is the same partitioning a join with
    the order lines needs, so the join adds no second exchange on this side.
    """
    return orders.select("order_id", *cols).dropDuplicates(["order_id"])


def counted_lines(orders: DataFrame, lines: DataFrame,
                  order_cols: Sequence[str] = (), line_cols: Sequence[str] = ()) -> DataFrame:
    """Order lines that count as sales, with their exact ``revenue``.

    A line counts if its order exists, its quantity is positive and its unit
    price is known; repeated rows count once.  ``order_cols`` are carried over
    from the order, ``line_cols`` from the line.  Lines are deduplicated after the join: the join output
    is already hash-partitioned by order_id, which satisfies the dedupe's
    distribution, so the dedupe is a local, shuffle-free step.
    """
    sold = (lines.select("order_id", "line_no", "product_id", "quantity",
                         "unit_price", "discount", *line_cols)
                 .filter((F.col("quantity") > 0) & F.col("unit_price").isNotNull()))
    return (sold.join(orders_by_id(orders, order_cols), "order_id")
                .dropDuplicates(["order_id", "line_no"])
                .withColumn("revenue", line_revenue()))


def unambiguous_orders(orders: DataFrame) -> DataFrame:
    """Distinct order rows, status normalised, minus order_ids with conflicting rows."""
    distinct = orders.repartition("order_id").distinct()
    counts = distinct.groupBy("order_id").agg(F.count(F.lit(1)).alias("_versions"))
    return (distinct.join(counts.filter(F.col("_versions") == 1), "order_id", "left_semi")
                    .withColumn("status", norm_lower("status")))


def clean_events(events: DataFrame, where: Column | None = None) -> DataFrame:
    """One row per event_id, the earliest-arriving copy, event_type normalised.

    ``where`` keeps only clean events that satisfy it (it may use the
    normalised event_type).  Catalyst cannot push such a filter below the
    dedupe, since the copy that wins decides.  So the winners are chosen on
    the three narrow columns (event_id, ingest_ts, event_ts) and the wide
    rows are joined back only where they pass the filter: a report on one
    event type shuffles the long URL and JSON text of that type only.
    Copies that share (event_id, ingest_ts) are identical, so that pair
    names the winning row.

    Few events have copies, so a limit per task before the shuffle would sort
    everything to remove little; events are shuffled first and sorted once.
    """
    if where is None:
        first = first_per_key(events.repartition("event_id"), ["event_id"], [F.col("ingest_ts"), F.col("event_ts")])
        return first.withColumn("event_type", norm_lower("event_type"))
    winners = first_per_key(events.select("event_id", "ingest_ts", "event_ts").repartition("event_id"),
                            ["event_id"], [F.col("ingest_ts"), F.col("event_ts")])
    candidates = events.withColumn("event_type", norm_lower("event_type")).filter(where)
    return candidates.join(winners, ["event_id", "ingest_ts", "event_ts"], "left_semi")


def current_shoppers(shoppers: DataFrame) -> DataFrame:
    """The latest version (greatest updated_ts) of each shopper, unchanged."""
    return latest_per_key(shoppers, ["shopper_id"], "updated_ts")


def small_dimension(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast for a reference table, after checking its size.

    The check counts rows, which for a reference table reads only Parquet
    footers.  Above the limit the table is returned unhinted and the planner
    (with adaptive execution) chooses the join strategy from real sizes.
    """
    if df.count() <= limit:
        return F.broadcast(df)
    return df
