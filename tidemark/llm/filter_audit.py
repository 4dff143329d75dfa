"""What each order of quality filters removes, and where.

A filter that runs early takes the blame for documents that later ones would
remove as well.  For n filters there are n! orders; all of them are audited
from the counts of each failure mask (the set of filters that a document
fails).  Orders are ranked as permutations in lexicographic order, so those
that share their first k filters are an interval of ranks.  A mask's documents
go at step k of exactly the orders whose first k - 1 filters they pass and
whose k-th they fail: their count is added at the interval's start and taken
off behind its end, and a prefix sum over the ranks gives every order's total.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import stored

MAX_FILTERS = 6


def removal_intervals(filters: int) -> list[tuple[int, int, int, int]]:
    """(mask, step, first rank, rank behind the last): when a mask's documents are removed.

    Bit i of a mask stands for filter i; steps count from 1.
    """
    found = []
    for step in range(1, filters + 1):
        width = factorial(filters - step)
        # Prefixes come in lexicographic order, so the i-th one starts at rank i * width.
        for i, prefix in enumerate(permutations(range(filters), step)):
            passed = sum(1 << f for f in prefix[:-1])
            found += [(mask, step, i * width, (i + 1) * width) for mask in range(1 << filters)
                      if mask >> prefix[-1] & 1 and not mask & passed]
    return found


def audit_filter_orders(docs: DataFrame, failures: dict[str, Column], part: Column,
                        losses: dict[str, Column], n_docs: Column | None = None) -> DataFrame:
    """Effect of every filter in every order of ``failures``, per value of ``part``.

    ``failures`` maps one-letter filter names to conditions under which a
    document fails; ``losses`` names conditions whose removed documents are
    counted apart.  Null conditions do not hold.  A null part is the empty string.

    Returns one row per part, ``filter_order`` and ``step``, with document
    counts: ``kept`` after the step, ``removed`` by it, ``redundant`` (failing
    its filter but removed earlier), ``unique_fails`` (failing only this
    filter), one column per loss, and ``shapley``, what the filter removes
    summed over all orders.  Repeated rows count each time; an empty table
    gives no rows.  After one aggregation the work depends only on the number
    of parts and filters.
    """
    names, spark = list(failures), docs.sparkSession
    n = len(names)
    if not 0 < n <= MAX_FILTERS or any(len(name) != 1 for name in names):
        raise ValueError(f"give 1 to {MAX_FILTERS} filters with names of one letter")
    holds = {name: F.coalesce(c, F.lit(False)).cast("int") for name, c in (failures | losses).items()}
    mask = sum((holds[name] * F.lit(1 << i) for i, name in enumerate(names)), F.lit(0))
    counts = ["docs", *losses]
    docs_here = F.lit(1) if n_docs is None else n_docs
    masks = stored(
        docs.select(F.coalesce(part.cast("string"), F.lit("")).alias("part"), mask.alias("mask"),
                    docs_here.cast("long").alias("docs"),
                    *[(holds[name] * docs_here).cast("long").alias(name) for name in losses])
            .groupBy("part", "mask").agg(*[F.sum(name).alias(name) for name in counts]),
        "filter_masks")

    ranks = factorial(n)
    intervals = spark.createDataFrame(removal_intervals(n), "mask int, step int, first int, behind int")
    edges = masks.join(F.broadcast(intervals), "mask").select(
        "part", "step", F.explode(F.array(
            F.struct(F.col("first").alias("rank"), *[F.col(c) for c in counts]),
            F.struct(F.col("behind").alias("rank"), *[(-F.col(c)).alias(c) for c in counts]))).alias("edge")
    ).select("part", "step", "edge.*").filter(F.col("rank") < ranks)
    # A zero at every rank and step, so that orders that remove nothing have their rows too.
    parts = masks.groupBy("part").agg(F.sum("docs").alias("all_docs"), *[
        F.sum(F.when(F.col("mask").bitwiseAND(1 << i) != 0, F.col("docs")).otherwise(0)).alias(f"fails_{i}")
        for i in range(n)], *[
        F.sum(F.when(F.col("mask") == 1 << i, F.col("docs")).otherwise(0)).alias(f"only_{i}") for i in range(n)])
    zeros = (parts.select("part", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step"))
                  .select("part", "step", F.explode(F.sequence(F.lit(0), F.lit(ranks - 1))).alias("rank"),
                          *[F.lit(0).cast("long").alias(c) for c in counts]))
    upto = Window.partitionBy("part", "step").orderBy("rank")
    removed = (edges.unionByName(zeros).groupBy("part", "step", "rank")
                    .agg(*[F.sum(c).alias(c) for c in counts])
                    .select("part", "step", "rank", *[F.sum(c).over(upto).alias(c) for c in counts]))

    orders = spark.createDataFrame([(i, list(p)) for i, p in enumerate(permutations(range(n)))],
                                   "rank int, filters array<int>")

    def of_filter(kind: str) -> Column:
        return F.element_at(F.array(*[F.col(f"{kind}_{i}") for i in range(n)]), F.col("filter") + 1)

    so_far = Window.partitionBy("part", "rank").orderBy("step")
    named = F.array(*[F.lit(name) for name in names])
    return (removed.join(F.broadcast(orders), "rank").join(parts, "part")
                   .withColumn("filter", F.element_at("filters", F.col("step")))
                   .select("part",
                           F.array_join(F.transform("filters", lambda f: F.get(named, f)), "").alias("filter_order"),
                           "step",
                           (F.col("all_docs") - F.sum("docs").over(so_far)).alias("kept"),
                           F.col("docs").alias("removed"),
                           (of_filter("fails") - F.col("docs")).alias("redundant"),
                           of_filter("only").alias("unique_fails"), *losses,
                           F.sum("docs").over(Window.partitionBy("part", "filter")).alias("shapley")))


def quality_failures(text: Column) -> dict[str, Column]:
    """Four common filters of web text, as conditions under which a text fails.

    A: under 50 words; B: distinct words under 65% of all; C: over 5% of the
    characters are A-Z; D: it holds one of ``#$%&*|``.
    """
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {"A": F.size(words) < 50, "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
            "C": 100 * capitals > 5 * F.length(text), "D": text.rlike(r"[#$%&*|]")}


def audit_quality_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          source_col: str = "source") -> DataFrame:
    """``audit_filter_orders`` per source for ``quality_failures`` and a filter of copies.

    A document fails that filter, E, if one with a smaller id has the same text
    anywhere in the table; a row without an id has no smaller one and is
    smaller than none.  ``good_lost`` and ``toxic_lost`` count the removed
    documents that ``labels`` gives quality 1 or toxic 1, in any row of their
    id.  Null texts are empty.  Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Two hashes of different kinds and the length tell texts apart in a large corpus.
    read = docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("part"),
                       F.struct(F.xxhash64(text), F.hash(text), F.length(text)).alias("content"),
                       *[fails.alias(name) for name, fails in quality_failures(text).items()])
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    alike = ["content", "part", "good", "toxic", *"ABCD"]
    by_id = read.join(marks, "id", "left").groupBy("id", *alike).agg(F.count(F.lit(1)).alias("n"))
    # Copies shrink to one row per source and label before those of one text meet.
    named = F.col("id").isNotNull()
    copies = by_id.groupBy(*alike).agg(
        F.sum("n").alias("n"), F.sum(F.when(named, 0).otherwise(F.col("n"))).alias("unnamed"),
        F.min(F.when(named, F.struct("id", "n"))).alias("first"))
    smallest = F.min("first.id").over(Window.partitionBy("content"))
    originals = copies.withColumn("originals", F.col("unnamed") + F.when(
        F.col("first.id") == smallest, F.col("first.n")).otherwise(0))
    counted = originals.select(*alike, F.explode(F.array(
        F.struct(F.lit(False).alias("E"), F.col("originals").alias("n")),
        F.struct(F.lit(True).alias("E"), (F.col("n") - F.col("originals")).alias("n")))).alias("copy"))
    return audit_filter_orders(
        counted.filter("copy.n > 0"), {**{name: F.col(name) for name in "ABCD"}, "E": F.col("copy.E")},
        F.col("part"), {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")}, F.col("copy.n"))
