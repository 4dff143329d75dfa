"""Gap-based sessionisation that stays balanced when one key is very hot.

The textbook plan, ``lag(ts) over (partition by key order by ts)``, sends every
event of a key to one task; a scripted account holding a tenth of all events
would then be sorted in a single task.  Here only a one-row-per-bucket summary
of (key, time bucket) is ordered per key.  That summary is bounded by the
covered time span, not by the number of events, so no task ever holds more than
one bucket of one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sessionize(df: DataFrame, key: str, ts: str, gap_seconds: int = 1800,
               bucket_seconds: int = 3600, out: str = "session_start", rows: DataFrame | None = None) -> DataFrame:
    """Add ``out``: the start time of the session each row belongs to.

    Rows of one ``key`` are ordered by ``ts``; a session starts at the first
    row and wherever the pause since the previous row is strictly longer than
    ``gap_seconds``.  Rows with equal ``ts`` always share a session.  Rows with
    a null key or time are dropped.

    A bucket is never longer than the gap, so its rows share a session, and its
    first and last time tell where sessions start.  If only some rows of ``df``
    need their session, pass them as ``rows`` (other columns may be added):
    they are returned, and all of ``df`` still counts for the pauses.
    """
    gap = gap_seconds * 1_000_000
    us = F.unix_micros(F.col(ts))
    bucket = us - F.pmod(us, F.lit(max(1, min(gap, bucket_seconds * 1_000_000))))

    def in_buckets(x: DataFrame) -> DataFrame:
        return x.filter(F.col(key).isNotNull() & F.col(ts).isNotNull()).withColumn("_b", bucket)

    per_key = Window.partitionBy(key).orderBy("_b")
    buckets = in_buckets(df).groupBy(key, "_b").agg(F.min(us).alias("_first"), F.max(us).alias("_last"))
    before = F.lag("_last").over(per_key)
    starts = F.when(before.isNull() | (F.col("_first") - before > gap), F.col("_first"))
    sessions = buckets.withColumn("_start", starts).select(
        key, "_b", F.timestamp_micros(F.max("_start").over(per_key)).alias(out))
    return in_buckets(df if rows is None else rows).join(sessions, [key, "_b"]).drop("_b")


MERGES = {"sum": F.sum, "min": F.min, "max": F.max}


def session_rollup(df: DataFrame, key: str, ts: str, gap_seconds: int = 1800,
                   bucket_seconds: int = 3600,
                   measures: dict[str, tuple] | None = None) -> DataFrame:
    """One row per session with mergeable measures, in a single pass over the events.

    Events are ordered per (key, time bucket) and cut into *local* sessions
    at pauses longer than ``gap_seconds``; local sessions are aggregated
    right away (map-side combined), so only one row per local session
    leaves the first stage.  Local sessions are then merged across bucket
    edges on that small table, whose size per key is bounded by the time
    span, not by the key's event count.

    ``measures`` maps an output name to ``(row_expression, merge)`` where
    merge is ``"sum"``, ``"min"``, ``"max"`` or ``"distinct"`` (a count of
    distinct non-null values).  Returns key, session_start, session_end,
    n_events and the measures.
    """
    measures = measures or {}
    gap = gap_seconds * 1_000_000
    bucket = bucket_seconds * 1_000_000
    cols = {name: expr for name, (expr, _) in measures.items()}
    x = (df.filter(F.col(key).isNotNull() & F.col(ts).isNotNull())
           .select(key, F.unix_micros(F.col(ts)).alias("_us"),
                   *[expr.alias(f"_m_{name}") for name, expr in cols.items()])
           .withColumn("_b", F.floor(F.col("_us") / F.lit(bucket)).cast("long")))
    in_bucket = Window.partitionBy(key, "_b").orderBy("_us")
    prev = F.lag("_us").over(in_bucket)
    x = x.withColumn("_starts", prev.isNull() | (F.col("_us") - prev > gap))
    x = x.withColumn("_local", F.max(F.when(F.col("_starts"), F.col("_us"))).over(
        in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    def local_agg(name, merge):
        c = F.col(f"_m_{name}")
        if merge == "distinct":
            return F.collect_set(c).alias(f"_m_{name}")
        return MERGES[merge](c).alias(f"_m_{name}")

    local = x.groupBy(key, "_local").agg(
        F.max("_us").alias("_end"), F.count(F.lit(1)).alias("n_events"),
        *[local_agg(name, merge) for name, (_, merge) in measures.items()])

    per_key = Window.partitionBy(key).orderBy("_local")
    prev_end = F.max("_end").over(per_key.rowsBetween(Window.unboundedPreceding, -1))
    local = local.withColumn("_new", prev_end.isNull() | (F.col("_local") - prev_end > gap))
    local = local.withColumn("_start", F.max(F.when(F.col("_new"), F.col("_local"))).over(
        per_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    def merge_agg(name, merge):
        c = F.col(f"_m_{name}")
        if merge == "distinct":
            return F.size(F.array_distinct(F.flatten(F.collect_list(c)))).cast("bigint").alias(name)
        if merge == "sum":
            return F.sum(c).alias(name)
        return MERGES[merge](c).alias(name)

    return (local.groupBy(key, "_start")
                 .agg(F.max("_end").alias("_end"), F.sum("n_events").alias("n_events"),
                      *[merge_agg(name, merge) for name, (_, merge) in measures.items()])
                 .select(key, F.timestamp_micros("_start").alias("session_start"),
                         F.timestamp_micros("_end").alias("session_end"), "n_events",
                         *measures.keys()))


def carry_forward(df: DataFrame, key: str, ts: str, tiebreak: str, values: dict[str, Column],
                  bucket_seconds: int = 3600) -> DataFrame:
    """Add, for each name in ``values``, the latest non-null value of ``key`` at or before the row.

    Rows are ordered by (ts, tiebreak).  As in :func:`sessionize`, windows run
    per (key, time bucket), and what a bucket leaves behind travels through a
    summary of one row per bucket.
    """
    x = df.withColumn("_b", F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000)).cast("long"))
    x = x.withColumns({f"_v_{name}": value for name, value in values.items()})
    so_far = Window.partitionBy(key, "_b").orderBy(ts, tiebreak).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    order = F.struct(ts, tiebreak)
    left = x.groupBy(key, "_b").agg(*[
        F.max_by(f"_v_{name}", F.when(F.col(f"_v_{name}").isNotNull(), order)).alias(name) for name in values])
    earlier = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    left = left.select(key, "_b", *[F.last(name, ignorenulls=True).over(earlier).alias(f"_c_{name}") for name in values])
    x = x.withColumns({f"_v_{name}": F.last(f"_v_{name}", ignorenulls=True).over(so_far) for name in values})
    return x.join(left, [key, "_b"]).withColumns({
        name: F.coalesce(f"_v_{name}", f"_c_{name}") for name in values}).drop(
        "_b", *[f"_{kind}_{name}" for name in values for kind in "vc"])
