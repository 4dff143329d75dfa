"""Reach between dates: sketches against exact counts."""

from pyspark.sql import functions as F

from tidemark.plans.reach import reach_of_ranges, refresh_day, summarise_days

SCHEMA = "day string, device_id string"


def test_estimates_lie_near_exact_counts(spark, scratch_dir):
    # Made-up visits: days of very different size, one without any, and devices that come back.
    visits = {f"2025-03-{day:02d}": {f"d{i * step}" for i in range(n)}
              for day, n, step in ((1, 40_000, 1), (2, 3, 7), (3, 30_000, 2), (5, 1, 1), (6, 500, 90), (9, 20_000, 3))}

    def events(days):
        rows = [(day, device) for day in days for device in visits[day]]
        return spark.createDataFrame(rows, SCHEMA).withColumn("event_ts", F.to_timestamp("day"))

    days = sorted(visits)
    target = f"{scratch_dir}/days"
    summarise_days(spark, target, events(days[:4]))
    summaries = summarise_days(spark, target, events(days[3:]))
    found = {(str(r["from_day"]), str(r["to_day"])): r for r in reach_of_ranges(summaries).collect()}
    assert len(found) == len(days) * (len(days) + 1) // 2
    for (a, b), row in found.items():
        within = set().union(*(visits[d] for d in days if a <= d <= b))
        assert abs(row["n_devices_est"] - len(within)) <= 0.05 * len(within)
        assert 0 <= row["n_both_est"]
        assert abs(row["n_both_est"] - len(visits[a] & visits[b])) <= 0.05 * len(visits[a] | visits[b])

    late = spark.createDataFrame([("2025-03-05", f"late{i}") for i in range(9)], SCHEMA).withColumn(
        "event_ts", F.to_timestamp("day"))
    refresh_day(spark, target, late)
    reach = {str(r["from_day"]): r["n_devices_est"] for r in reach_of_ranges(spark.read.parquet(target)).filter(
        "from_day = to_day").collect()}
    assert reach["2025-03-05"] == 10 and reach["2025-03-02"] == 3
