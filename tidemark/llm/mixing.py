"""Mix sources to target weights by Pareto order sampling.

Every source has a word budget.  A budget above the source's size first gives
each document its certain whole copies; the rest is a sample without
replacement.  A document's rank is its random odds u / (1 - u) over its
inclusion odds, and the lowest ranks are taken until the budget is met.  The
random numbers are hashes of the document ids, so a rerun takes the same copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import stored

# Ranks are summed per slice first, so no window holds more than a slice of a source.
RANK_SLICES = 4096


def word_count(text: str | Column) -> Column:
    """Number of runs of anything but ASCII white space; null counts as none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, share: float, max_copies: float) -> DataFrame:
    """Split ``share`` times all words among ``sources`` by weight.

    ``sources`` has one row per source with ``source``, ``weight`` (positive)
    and ``source_size``.  A target stops at ``max_copies`` times its source's
    size; the excess goes to the others by weight until none is above.  Adds
    ``target``.  Runs on one row per source.
    """
    everyone = Window.partitionBy()
    order = Window.orderBy("_full", F.col("source").asc_nulls_last())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(
        0, Window.unboundedFollowing)
    cap = F.col("source_size") * F.lit(float(max_copies))
    # The level is words per weight; a source is full once the level reaches _full.
    levels = (sources.withColumn("_full", cap / F.col("weight"))
                     .withColumn("_level", (F.lit(float(share)) * F.sum("source_size").over(everyone)
                                            - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
                                 / F.sum("weight").over(onward)))
    open_level = F.min(F.when(F.col("_level") <= F.col("_full"), F.struct("_full", "_level")))
    return (levels.withColumn("_open", open_level.over(everyone)["_level"])
                  .withColumn("target", F.least(cap, F.coalesce(F.col("_open") * F.col("weight"), cap)))
                  .select("source", "weight", "source_size", "target"))


def _cuts(live: DataFrame) -> DataFrame:
    """Where each source's draw stops: (cut_source, ``cut``, ``drawn`` words).

    ``live`` has the candidates of every source, none larger than its ``gap``.
    Documents at positions below ``cut`` fit into the gap; equal positions
    are taken or left together.
    """
    slices = live.groupBy("source", "gap", F.floor(F.col("position") * RANK_SLICES).alias("slice")).agg(
        F.sum("size").alias("_words"))
    upto = Window.partitionBy("source").orderBy("slice")
    slices = slices.withColumn("_upto", F.sum("_words").over(upto))
    full = slices.filter(F.col("_upto") > F.col("gap")).groupBy(F.col("source").alias("_s")).agg(
        F.min_by(F.struct("slice", (F.col("_upto") - F.col("_words")).alias("before")), "slice").alias("_at"))
    edge = live.join(full, F.col("source").eqNullSafe(F.col("_s"))
                    & (F.floor(F.col("position") * RANK_SLICES) == F.col("_at.slice")))
    inside = Window.partitionBy("source").orderBy("position").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    total = F.col("_at.before") + F.sum("size").over(inside)
    stops = edge.withColumn("_total", total).groupBy(F.col("source").alias("_e")).agg(
        F.min(F.when(F.col("_total") > F.col("gap"), F.col("position"))).alias("cut"),
        F.coalesce(F.max(F.when(F.col("_total") <= F.col("gap"), F.col("_total"))),
                   F.max("_at.before")).alias("drawn"))
    all_words = slices.groupBy(F.col("source").alias("cut_source")).agg(F.sum("_words").alias("_all"))
    return all_words.join(stops, F.col("cut_source").eqNullSafe(F.col("_e")), "left").select(
        "cut_source", F.coalesce("cut", F.lit(1.0)).alias("cut"),
        F.coalesce("drawn", "_all").alias("drawn"))


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.0, max_copies: int = 2,
                length_power: float = 0.5, seed: int = 0, passes: int = 3, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How many copies of each document a mix takes.

    ``weights`` has ``source`` and a positive ``weight`` for every source of
    ``docs``, null included; the mix aims at ``share`` times all words.
    Inclusion odds grow with the words of a document to the ``length_power``.
    A document that no longer fits ends a draw; the next of the ``passes``
    fills what is left with documents small enough, so that a source stays
    below its target by a fraction of a short document where it has any.

    Returns one row per input row: the id, ``source``, ``size`` (words),
    ``source_size``, ``target`` and ``copies``, at most ``max_copies``.  Null
    and empty texts have size 0.  Rows that agree in id and size, such as
    repeated rows or rows without an id, are taken or left together.  An empty
    table gives no rows; other columns are ignored.
    """
    sizes = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                               word_count(F.col(text_col)).alias("size")), "mix_sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = weights.select(F.col("source").alias("_w"), "weight")
    totals = totals.join(named, F.col("source").eqNullSafe(F.col("_w"))).drop("_w")

    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = (source_targets(totals, share, max_copies)
            .withColumn("whole", F.floor(ratio + F.lit(1e-12)))
            .withColumn("gap", F.col("target") - F.col("whole") * F.col("source_size"))
            .withColumn("cuts", F.array().cast("array<struct<size:double,position:double>>"))
            .withColumnRenamed("source", "plan_source"))
    plan = stored(plan, "mix_plan")

    # The order of u / (1 - u) / odds, mapped to [0, 1).  A source's common factor in the
    # inclusion odds leaves the order as it is.
    u = (F.pmod(F.xxhash64(F.lit(seed), "id", "size"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rank = u / (1 - u) / F.pow(F.greatest(F.col("size"), F.lit(1)), F.lit(float(length_power)))
    ranked = sizes.withColumn("position", rank / (1 + rank))
    taken = F.exists("cuts", lambda c: (F.col("size") <= c["size"]) & (F.col("position") < c["position"]))
    for _ in range(passes):
        live = ranked.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).filter(
            (F.col("size") <= F.col("gap")) & ~taken).select("source", "size", "position", "gap")
        cuts = _cuts(live)
        plan = stored(plan.join(cuts, F.col("plan_source").eqNullSafe(F.col("cut_source")), "left").select(
            "plan_source", "weight", "source_size", "target", "whole",
            (F.col("gap") - F.coalesce("drawn", F.lit(0))).alias("gap"),
            F.when(F.col("cut").isNull(), F.col("cuts")).otherwise(F.concat("cuts", F.array(F.struct(
                F.col("gap").alias("size"), F.col("cut").alias("position"))))).alias("cuts")), "mix_plan")
    copies = F.least(F.col("whole") + taken.cast("int"), F.lit(max_copies)).cast("int")
    return ranked.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
        copies.alias("copies"))


def cycled_weights(docs: DataFrame, cycle: tuple[float, ...], source_col: str = "source") -> DataFrame:
    """(source, weight): the values of ``cycle`` in turn, sources by code point and null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(cycle))) + 1
    return docs.select(F.col(source_col).alias("source")).distinct().withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in cycle]), turn))
