"""Pipeline behaviours: reruns, quarantine reasons, upsert laws, history extension, backfill."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions.columns import utc_date
from tidemark.plans import ingest
from tidemark.sources.tables import SCHEMAS, ShopTables


def test_orders_rerun_gives_same_rows_and_reasons(spark, sf001, scratch_dir):
    first = sorted(map(tuple, ingest.ingest_shop_orders(spark, sf001, out=f"{scratch_dir}/a").collect()))
    again = ingest.ingest_shop_orders(spark, sf001, out=f"{scratch_dir}/a")
    second = sorted(map(tuple, again.collect()))
    assert first == second and len(first) > 0
    q = spark.read.parquet(f"{scratch_dir}/a/quarantine")
    reasons = {r["r"] for r in q.select(F.explode("reasons").alias("r")).distinct().collect()}
    assert reasons <= {"unknown_market", "bad_status", "conflicting_order_id"}
    assert "unknown_market" in reasons
    raw_distinct = ShopTables(spark, sf001).shop_orders.withColumn(
        "status", F.lower(F.trim("status"))).distinct().count()
    assert q.count() + len(first) == raw_distinct


def test_upserts_are_order_and_batch_independent(spark, sf001, scratch_dir):
    shoppers = ShopTables(spark, sf001).shoppers
    whole = ingest.upsert_shoppers(spark, f"{scratch_dir}/whole", shoppers)
    day = F.to_date("updated_ts")
    newer = shoppers.filter(day >= "2023-01-01")
    older = shoppers.filter(day < "2023-01-01")
    target = f"{scratch_dir}/split"
    ingest.upsert_shoppers(spark, target, newer)
    ingest.upsert_shoppers(spark, target, older)          # older versions never win
    merged = ingest.upsert_shoppers(spark, target, older)  # replaying changes nothing
    assert merged.count() == whole.count()
    assert merged.exceptAll(whole).count() == 0


def test_day_by_day_updates_resume_after_last_date(spark, sf001, scratch_dir):
    target = f"{scratch_dir}/daily"
    part = ingest.upsert_shopper_updates(spark, sf001, out=target, through=dt.date(2021, 6, 30))
    assert ingest._read_state(spark, target)["last_applied_date"] <= "2021-06-30"
    full = ingest.upsert_shopper_updates(spark, sf001, out=target)
    again = ingest.upsert_shopper_updates(spark, sf001, out=target)
    one_go = ingest.upsert_shopper_updates(spark, sf001, out=f"{scratch_dir}/one")
    assert part.count() < full.count()
    assert full.exceptAll(one_go).count() == 0 and again.exceptAll(one_go).count() == 0
    # Both ways log the same changes for every date, and the insertions add up to the table.
    logs = [sorted(map(tuple, spark.read.parquet(f"{scratch_dir}/{name}/_log/*").collect())) for name in ("daily", "one")]
    dates = ShopTables(spark, sf001).shoppers.select(utc_date("updated_ts")).distinct().count()
    assert logs[0] == logs[1] and len(logs[0]) == dates
    assert sum(inserted for _, inserted, _ in logs[0]) == one_go.count()


def test_history_extension_closes_current_rows(spark, sf001):
    shoppers = ShopTables(spark, sf001).shoppers
    cut = F.col("updated_ts") < F.lit("2023-01-01").cast("timestamp")
    early = ingest.build_history(shoppers.filter(cut))
    extended = ingest.extend_history(early, shoppers.filter(~cut))
    full = ingest.build_history(shoppers)
    got = sorted(map(tuple, extended.collect()), key=repr)
    assert got == sorted(map(tuple, full.collect()), key=repr) and got
    current = {}
    for r in extended.collect():
        current[r["shopper_id"]] = current.get(r["shopper_id"], 0) + int(r["is_current"])
    assert set(current.values()) == {1}


def test_backfill_incremental_equals_single_run(spark, sf001, scratch_dir):
    inc = f"{scratch_dir}/inc"
    ingest.events_by_day_backfill(spark, sf001, out=inc, until=dt.datetime(2025, 3, 20))
    stepped = ingest.events_by_day_backfill(spark, sf001, out=inc)
    single = ingest.events_by_day_backfill(spark, sf001, out=f"{scratch_dir}/single")
    assert stepped.count() == single.count() > 0
    assert stepped.exceptAll(single).count() == 0
    events = spark.read.parquet(f"{inc}/events")
    assert events.count() == events.select("event_id").distinct().count()


def test_erasure_leaves_no_erased_id(spark, sf001, scratch_dir):
    out = f"{scratch_dir}/erase"
    report = {r["table_name"]: r["n_rows_changed"] for r in
              ingest.erase_shoppers(spark, sf001, out=out).collect()}
    assert report["shoppers"] > 0
    cur_ids = ingest.current_shoppers(ShopTables(spark, sf001).shoppers).filter(
        F.lower(F.trim("email")).endswith(".invalid")).select("shopper_id")
    for table, col in (("shoppers", "shopper_id"), ("shop_orders", "shopper_id"),
                       ("web_events", "user_id")):
        left = spark.read.parquet(f"{out}/{table}")
        assert left.join(cur_ids.withColumnRenamed("shopper_id", col), col, "left_semi").count() == 0
    assert spark.read.parquet(f"{out}/_audit").count() == 3


def test_interrupted_commit_keeps_the_shopper_table(spark, sf0001, scratch_dir):
    from pathlib import Path

    from tidemark.sources.tables import ShopTables

    shoppers = ShopTables(spark, sf0001).shoppers
    target = f"{scratch_dir}/current"
    ingest.upsert_shoppers(spark, target, shoppers)
    before = ingest.read_current_table(spark, target).count()
    Path(f"{target}/_state/v2").mkdir()  # a commit that died before its record was written
    assert ingest.read_current_table(spark, target).count() == before
    assert ingest.upsert_shoppers(spark, target, shoppers.limit(1)).count() == before > 1


def test_backfill_marks_do_not_depend_on_the_time_zone(spark, sf0001, scratch_dir, monkeypatch):
    import datetime as dt
    import time

    for zone in ("Asia/Tokyo", "America/Los_Angeles"):
        monkeypatch.setenv("TZ", zone)
        time.tzset()
        out = f"{scratch_dir}/{zone.replace('/', '_')}"
        ingest.events_by_day_backfill(spark, sf0001, out, until=dt.datetime(2025, 3, 15, 12))
        got = ingest.events_by_day_backfill(spark, sf0001, out)
        want = ingest.events_by_day_backfill(spark, sf0001, f"{out}_once")
        assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
    monkeypatch.undo()
    time.tzset()


def test_shared_events_carry_keyed_tokens_only(spark, sf0001, scratch_dir):
    import hashlib
    import hmac

    # Made-up keys, one longer than a hash block.
    for n, key in enumerate((b"made-up key", b"k" * 100)):
        got = ingest.shareable_events(spark, sf0001, key, f"{scratch_dir}/{n}")
        raw = spark.read.parquet(f"{sf0001}/web_events.parquet").select("event_id", "user_id", "device_id").distinct()
        rows = got.join(raw, "event_id").collect()
        assert got.count() == raw.select("event_id").distinct().count() > 0
        for r in rows:
            device = hmac.new(key, f"device:{r['device_id']}".encode(), hashlib.sha256).hexdigest()
            user = r["user_id"] is not None and hmac.new(key, f"user:{r['user_id']}".encode(), hashlib.sha256).hexdigest()
            assert r["device_token"] == device and r["user_token"] == (user or None)
            assert "?" not in r["path"] and "#" not in r["path"]
    assert set(got.columns) == {"event_id", "user_token", "device_token", "event_type", "event_ts", "path",
                                "product_id", "value"}


def test_two_deliveries_on_one_day_lose_nothing_and_rewrite_nothing(spark, scratch_dir):
    import os

    # Made-up versions: the second delivery has later ones of the same day, a late one of an earlier day and a new shopper.
    def versions(*rows):
        return spark.createDataFrame([(i, f"{i}@x", at) for i, at in rows], "shopper_id bigint, email string, at string").select(
            "shopper_id", "email", *[F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS["shoppers"].fields[2:-1]],
            F.col("at").cast("timestamp").alias("updated_ts"))

    first = versions((1, "2025-03-01 08:00:00"), (2, "2025-03-02 08:00:00"), (3, "2025-03-02 09:00:00"))
    second = versions((1, "2025-03-01 12:00:00"), (2, "2025-03-02 18:00:00"), (3, "2025-03-01 07:00:00"), (4, "2025-03-02 10:00:00"))
    ingest.apply_updates(spark, f"{scratch_dir}/current", first)
    got = ingest.apply_updates(spark, f"{scratch_dir}/current", first.unionByName(second))
    latest = {r["shopper_id"]: str(r["updated_ts"])[5:13] for r in got.collect()}
    assert latest == {1: "03-01 12", 2: "03-02 18", 3: "03-02 09", 4: "03-02 10"}

    target = f"{scratch_dir}/history"
    ingest.store_history(spark, target, first)
    stored = {f: os.stat(f"{target}/rows/load=1/{f}").st_mtime_ns for f in os.listdir(f"{target}/rows/load=1")}
    history = ingest.store_history(spark, target, first.unionByName(second))
    whole = ingest.build_history(first.unionByName(second))
    assert history.exceptAll(whole).count() == 0 and history.count() == 7
    assert stored == {f: os.stat(f"{target}/rows/load=1/{f}").st_mtime_ns for f in os.listdir(f"{target}/rows/load=1")}
    # The late version of shopper 3 leaves that shopper's stored row as it is.
    assert spark.read.parquet(f"{target}/rows/load=2").count() == 6
    ingest.store_history(spark, target, second)
    assert not os.path.exists(f"{target}/rows/load=3")
