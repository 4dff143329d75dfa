"""How many devices visited between any two dates, from stored daily summaries.

A day is summed up by a theta sketch of its devices: a few kilobytes, however
many devices came, that can be united and intersected with those of other
days.  Sketches of 2, 4, 8 ... days in a row are united from the daily ones;
any range of dates is then the union of two of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import utc_date
from tidemark.session import run_folder
from tidemark.sources.tables import ShopTables, read_output

# 2^14 hashes a sketch: a standard error of 0.8% for the devices of a range.
LOG_NOMINAL = 14
DAY_SCHEMA = "day date, devices binary"


def summarise_days(spark: SparkSession, target: str, events: DataFrame) -> DataFrame:
    """Store one summary for each day of ``events`` that has none yet; returns all summaries.

    A new day needs only its own events.  To take in late arrivals, give a
    day's events again with :func:`refresh_day`.
    """
    stored = read_output(spark, target, DAY_SCHEMA)
    days = events.select(utc_date("event_ts").alias("day"), "device_id").filter("day is not null and device_id is not null")
    known = [row["day"] for row in stored.select("day").distinct().collect()]
    new = days.filter(~F.col("day").isin(known)) if known else days
    (new.groupBy("day").agg(F.theta_sketch_agg("device_id", F.lit(LOG_NOMINAL)).alias("devices"))
        .write.mode("append").partitionBy("day").parquet(target))
    return read_output(spark, target, DAY_SCHEMA)


def refresh_day(spark: SparkSession, target: str, events: DataFrame) -> None:
    """Add ``events``, late arrivals for example, to the summaries of their days; other days stay."""
    late = events.select(utc_date("event_ts").alias("day"), "device_id").filter("day is not null and device_id is not null") \
                 .groupBy("day").agg(F.theta_sketch_agg("device_id", F.lit(LOG_NOMINAL)).alias("devices")).checkpoint()
    stored = read_output(spark, target, DAY_SCHEMA).join(late.select("day"), "day", "left_semi")
    merged = stored.select("day", "devices").union(late).groupBy("day").agg(
        F.theta_union_agg("devices", F.lit(LOG_NOMINAL)).alias("devices")).checkpoint()
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(target))


def reach_of_ranges(summaries: DataFrame) -> DataFrame:
    """Estimated devices for every pair of summarised days: from the first to the last, and on both.

    Works on one sketch per day and length, not on events.
    """
    days = summaries.select("day", F.datediff("day", F.lit("1970-01-01")).alias("at"), "devices").checkpoint()
    first, last = days.agg(F.min("at"), F.max("at")).first()
    # Runs of 2^k days from each date on, empty days included.
    level = (days.select("at", "devices") if first is None else
             days.sparkSession.range(first, last + 1).select(F.col("id").cast("int").alias("at"))
                 .join(days.select("at", "devices"), "at", "left"))
    levels, length = [level.withColumn("k", F.lit(0))], 1
    while first is not None and 2 * length <= last - first + 1:
        after = level.select((F.col("at") - length).alias("at"), F.col("devices").alias("more"))
        level = level.join(after, "at").select("at", F.when(F.col("devices").isNull(), F.col("more")).when(
            F.col("more").isNull(), F.col("devices")).otherwise(
            F.theta_union("devices", "more", F.lit(LOG_NOMINAL))).alias("devices")).checkpoint()
        levels.append(level.withColumn("k", F.lit(len(levels))))
        length *= 2
    runs = levels[0]
    for level in levels[1:]:
        runs = runs.union(level)

    left = days.select(F.col("day").alias("from_day"), F.col("at").alias("from_at"), F.col("devices").alias("from_devices"),
                       F.explode(F.sequence("at", F.lit(last).cast("int"))).alias("to_at"))
    right = days.select(F.col("day").alias("to_day"), F.col("at").alias("to_at"), F.col("devices").alias("to_devices"))
    pairs = left.join(right, "to_at").withColumn(
        "k", F.floor(F.log2((F.col("to_at") - F.col("from_at") + 1).cast("double") + 1e-9)).cast("int"))
    start = runs.select(F.col("at").alias("from_at"), "k", F.col("devices").alias("head"))
    end = runs.select((F.col("at") + F.pow(F.lit(2), F.col("k")).cast("int") - 1).alias("to_at"), "k", F.col("devices").alias("tail"))
    return (pairs.join(start, ["from_at", "k"]).join(end, ["to_at", "k"])
                 .select("from_day", "to_day",
                         F.theta_sketch_estimate(F.theta_union("head", "tail", F.lit(LOG_NOMINAL))).cast("double")
                          .alias("n_devices_est"),
                         F.theta_sketch_estimate(F.theta_intersection("from_devices", "to_devices")).cast("double")
                          .alias("n_both_est")))


def reach_between_dates(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Estimated devices between any two days with events, and on both of them."""
    t = ShopTables(spark, base)
    target = out or run_folder(spark, "reach_between_dates")
    return reach_of_ranges(summarise_days(spark, f"{target}/days", t.web_events))
