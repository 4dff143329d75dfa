"""What each traffic source contributes to purchases.

Visits are seen as a random walk over traffic sources that ends with a purchase
or without one.  A source is worth the share of purchases that would be lost if
every walk ended where it meets that source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import json_object, variant_field
from tidemark.operators.graph import with_previous
from tidemark.plans.common import clean_events
from tidemark.sources.tables import ShopTables

# Chances below this no longer change a double.
NEGLIGIBLE = 1e-30


def source_steps(events: DataFrame) -> DataFrame:
    """How often users went from one source to the next: (source, next_source, n).

    ``events`` are clean.  A null ``source`` is the start of a path, a null
    ``next_source`` its purchase; paths that end without one have no last step
    here.  A step needs only the event before, so a busy user is split by hour.
    """
    known = (events.filter(F.col("user_id").isNotNull())
                   .select("user_id", "event_ts", "event_id", json_object("props").alias("_props"),
                           F.coalesce(F.col("event_type") == "purchase", F.lit(False)).alias("bought"))
                   .withColumn("ref", variant_field(F.col("_props"), "$.ref", "string")).drop("_props")
                   .filter(F.col("ref").isNotNull() | F.col("bought")).checkpoint())
    x = with_previous(known, "user_id", "event_ts", "event_id", ["ref", "bought"])
    before = F.when(~F.col("prev_bought"), F.col("prev_ref"))
    purchase = F.lit(None).cast("string")
    steps = F.array(F.struct(before.alias("source"), F.col("ref").alias("next_source")),
                    F.when(F.col("bought"), F.struct(F.col("ref").alias("source"), purchase.alias("next_source"))))
    return (x.select(F.inline(F.filter(steps, lambda s: s["source"].isNotNull() | s["next_source"].isNotNull())))
             .groupBy("source", "next_source").agg(F.count(F.lit(1)).alias("n")))


def expected_visits(moves: DataFrame, sources: DataFrame) -> DataFrame:
    """(source, later, visits): how often a walk from ``source`` is expected to be at ``later``.

    ``moves`` (source, later, p) are the chances of one step.  The sum over all
    numbers of steps doubles its length in every pass, so even walks of a
    million steps need few passes.  The table has a row for each pair of
    sources that can follow one another, which suits thousands of sources.
    """
    one = sources.select("source", F.col("source").alias("later"), F.lit(1.0).alias("p"))
    table = (moves.select(F.lit(False).alias("summed"), "source", "later", "p")
                  .union(one.select(F.lit(True), "source", "later", "p")).checkpoint())
    while not table.filter("not summed").isEmpty():
        first = table.filter("not summed").select("source", F.col("later").alias("_via"), F.col("p").alias("_p"))
        further = first.join(table.withColumnRenamed("source", "_via"), "_via").select(
            "summed", "source", "later", (F.col("_p") * F.col("p")).alias("p"))
        table = (further.union(table.filter("summed")).groupBy("summed", "source", "later")
                        .agg(F.sum("p").alias("p")).filter(F.col("p") > NEGLIGIBLE).checkpoint())
    return table.select("source", "later", F.col("p").alias("visits"))


def removal_effects(steps: DataFrame) -> DataFrame:
    """(ref, removal_effect, credit) from the steps of :func:`source_steps`.

    The purchases that pass a source are the chance of ever reaching it times
    the chance of a purchase from there on; the first is its expected visits
    from the start divided by those from itself.
    """
    steps = steps.checkpoint()
    touches = (steps.filter("next_source is not null").groupBy(F.col("next_source").alias("source"))
                    .agg(F.sum("n").alias("_touches")))
    chances = steps.join(touches, "source").select(
        "source", F.col("next_source").alias("later"), (F.col("n") / F.col("_touches")).alias("p"))
    visits = expected_visits(chances.filter("later is not null"), touches).checkpoint()
    starts = steps.filter("source is null").select(F.col("next_source").alias("source"), F.col("n").alias("_starts"))
    reached = (visits.join(starts, "source").groupBy(F.col("later").alias("source"))
                     .agg(F.sum(F.col("visits") * F.col("_starts")).alias("_reached")))
    buying = chances.filter("later is null").select(F.col("source").alias("later"), "p")
    bought = (visits.join(buying, "later").groupBy("source")
                    .agg(F.sum(F.col("visits") * F.col("p")).alias("_bought")))
    purchases = starts.join(bought, "source").agg(F.sum(F.col("_starts") * F.col("_bought")).alias("_purchases"))
    effects = (visits.filter("source = later").join(reached, "source").join(bought, "source", "left")
                     .crossJoin(F.broadcast(purchases))
                     .select(F.col("source").alias("ref"), F.try_divide(
                         F.col("_reached") * F.coalesce("_bought", F.lit(0.0)),
                         F.col("visits") * F.col("_purchases")).alias("removal_effect")).checkpoint())
    total = effects.agg(F.sum("removal_effect").alias("_total"))
    return effects.crossJoin(F.broadcast(total)).select(
        "ref", "removal_effect", F.try_divide("removal_effect", "_total").alias("credit"))


def source_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Each traffic source's removal effect and its share of the credit for purchases.

    Both are null if nobody with a known source bought anything.
    """
    return removal_effects(source_steps(clean_events(ShopTables(spark, base).web_events)))
