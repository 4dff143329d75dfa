"""Ingest pipelines: raw deliveries in, clean tables and quarantine out.

Each pipeline reads with the declared schema, writes its outputs under an
``out`` folder (by default a fresh folder below ``spark.checkpoint.dir``) and
returns the clean table as read back from storage.  Writes replace the
previous output, so rerunning a pipeline on the same input gives the same
table.  Merges that read and rewrite the same table cut the lineage with
``checkpoint()`` first, and commit a new snapshot folder before moving the
table's pointer, so a failed run never leaves a half-written current table.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import secrets
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import (EVENT_TYPES, ORDER_STATUSES, json_object, month_start,
                                        norm_lower, strip_ws, url_path, utc_date)
from tidemark.operators.dedupe import latest_per_key
from tidemark.plans.common import (clean_events, counted_lines, current_shoppers, orders_by_id,
                                   small_dimension, unambiguous_orders)
from tidemark.session import run_folder
from tidemark.sources.tables import SCHEMAS, ShopTables, read_output

ORDER_COLUMNS = [f.name for f in SCHEMAS["shop_orders"].fields]
LINE_COLUMNS = [f.name for f in SCHEMAS["order_lines"].fields]
EVENT_COLUMNS = [f.name for f in SCHEMAS["web_events"].fields]
SHOPPER_COLUMNS = [f.name for f in SCHEMAS["shoppers"].fields]


def _out(spark: SparkSession, out: str | None, job: str) -> str:
    return (out or run_folder(spark, job)).rstrip("/")


def _save(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path``; each partition gets few files, a large one several."""
    if partition_by:
        df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def _reasons(*checks: tuple[str, F.Column]) -> F.Column:
    """Array of the names whose check is true (empty when the row is clean)."""
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                    lambda r: r.isNotNull())


def _split(spark: SparkSession, rows: DataFrame, out: str, columns: list[str],
           partition_by: list[str] | None = None) -> DataFrame:
    """Write rows with reasons to ``quarantine``, the rest to ``clean``; return clean."""
    rows = rows.withColumn("_bad", F.size("reasons") > 0)
    staged = rows.checkpoint()
    _save(staged.filter("_bad").drop("_bad"), f"{out}/quarantine")
    _save(staged.filter(~F.col("_bad")).select(*columns), f"{out}/clean", partition_by)
    return spark.read.parquet(f"{out}/clean").select(*columns)


def ingest_shop_orders(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Clean orders: repeats dropped, status normalised, bad or conflicting orders quarantined."""
    t = ShopTables(spark, base)
    out = _out(spark, out, "ingest_shop_orders")
    orders = (t.shop_orders.withColumn("status", norm_lower("status"))
                           .repartition("order_id").distinct())
    markets = small_dimension(t.markets.select("market_id", F.lit(True).alias("_known")))
    versions = F.count(F.lit(1)).over(Window.partitionBy("order_id"))
    x = orders.join(markets, "market_id", "left").withColumn("_versions", versions)
    rows = x.withColumn("reasons", _reasons(
        ("unknown_market", F.col("_known").isNull()),
        ("bad_status", ~F.coalesce(F.col("status").isin(*ORDER_STATUSES), F.lit(False))),
        ("conflicting_order_id", F.col("_versions") > 1))).drop("_known", "_versions")
    return _split(spark, rows.select(*ORDER_COLUMNS, "reasons"), out, ORDER_COLUMNS)


def ingest_order_lines(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Clean order lines: repeats dropped; orphan, non-positive, unpriced or conflicting lines quarantined."""
    t = ShopTables(spark, base)
    out = _out(spark, out, "ingest_order_lines")
    lines = t.order_lines.repartition("order_id").distinct()
    known = t.shop_orders.select("order_id").distinct().withColumn("_known", F.lit(True))
    versions = F.count(F.lit(1)).over(Window.partitionBy("order_id", "line_no"))
    x = lines.join(known, "order_id", "left").withColumn("_versions", versions)
    rows = x.withColumn("reasons", _reasons(
        ("orphan_line", F.col("_known").isNull()),
        ("nonpositive_quantity", F.col("quantity") <= 0),
        ("missing_unit_price", F.col("unit_price").isNull()),
        ("conflicting_line", F.col("_versions") > 1))).drop("_known", "_versions")
    return _split(spark, rows.select(*LINE_COLUMNS, "reasons"), out, LINE_COLUMNS)


def ingest_products(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Clean catalogue: names and brands trimmed, missing category 'unknown'; odd prices reported."""
    t = ShopTables(spark, base)
    out = _out(spark, out, "ingest_products")
    products = t.products.select(
        "product_id", "sku", strip_ws("product_name").alias("product_name"),
        strip_ws("brand").alias("brand"),
        F.coalesce("category", F.lit("unknown")).alias("category"),
        "list_price", "launched_on", "is_active")
    _save(products.filter(~(F.col("list_price") > 0)), f"{out}/price_report")
    _save(products, f"{out}/clean")
    return spark.read.parquet(f"{out}/clean").select(*products.columns)


def load_markets(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Publish the market reference table unchanged."""
    t = ShopTables(spark, base)
    out = _out(spark, out, "load_markets")
    _save(t.markets.coalesce(1), f"{out}/markets")
    return spark.read.parquet(f"{out}/markets").select(*t.markets.columns)


def dedupe_web_events(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Clean clickstream table: one row per event_id (earliest arrival), event_type normalised."""
    t = ShopTables(spark, base)
    out = _out(spark, out, "dedupe_web_events")
    ev = clean_events(t.web_events).select(*EVENT_COLUMNS)
    _save(ev.withColumn("event_date", utc_date("event_ts")), f"{out}/events", ["event_date"])
    return read_output(spark, f"{out}/events", SCHEMAS["web_events"]).select(*EVENT_COLUMNS)


def _event_failures(ev: DataFrame) -> DataFrame:
    return ev.withColumn("reasons", _reasons(
        ("bad_type", ~F.coalesce(F.col("event_type").isin(*EVENT_TYPES), F.lit(False))),
        ("bad_props", json_object("props").isNull()),
        ("no_value", (F.col("event_type") == "purchase") & F.col("value").isNull())))


def quarantine_bad_events(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Failing events with one row per reason; passing events go to the clean table."""
    t = ShopTables(spark, base)
    out = _out(spark, out, "quarantine_bad_events")
    checked = _event_failures(clean_events(t.web_events)).checkpoint()
    _save(checked.filter(F.size("reasons") == 0).select(*EVENT_COLUMNS), f"{out}/clean")
    bad = checked.select("event_id", F.explode("reasons").alias("reason"), "props")
    _save(bad, f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine").select("event_id", "reason", "props")


def order_facts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Wide fact table, one row per counted line of an unambiguous order, partitioned by month."""
    t = ShopTables(spark, base)
    out = _out(spark, out, "order_facts")
    # Lines of orders outside the unambiguous set are dropped anyway, so the
    # unambiguous orders (one row per order_id) serve as the order side of
    # the counted-line join directly: one pass over the orders.
    orders = unambiguous_orders(t.shop_orders)
    lines = counted_lines(orders, t.order_lines,
                          ["order_ts", "shopper_id", "status", "channel", "market_id"])
    regions = small_dimension(t.markets.select("market_id", "region_name"))
    products = t.products.select("product_id", "brand", "category")
    facts = (lines.join(regions, "market_id", "left").join(products, "product_id", "left")
                  .select("order_id", "line_no", "order_ts", "shopper_id", "status", "channel",
                          "market_id", "region_name", "product_id", "brand", "category",
                          "quantity", "unit_price", "discount",
                          F.col("revenue").cast("decimal(38,4)").alias("revenue")))
    _save(facts.withColumn("order_month", month_start("order_ts")), f"{out}/facts",
          ["order_month"])
    return read_output(spark, f"{out}/facts", facts.schema).select(*facts.columns)


def order_total_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Orders whose billed total differs from the sum of their lines (or is missing)."""
    t = ShopTables(spark, base)
    orders = unambiguous_orders(t.shop_orders).select("order_id", "total_amount")
    lines = (counted_lines(t.shop_orders, t.order_lines)
             .groupBy("order_id").agg(F.sum("revenue").alias("_sum")))
    x = orders.join(lines, "order_id", "left")
    computed = F.coalesce(F.round("_sum", 2), F.lit(0)).cast("decimal(38,2)")
    x = x.select("order_id", F.col("total_amount").alias("billed"), computed.alias("computed"),
                 F.col("_sum").isNull().alias("_none"))
    return (x.filter(F.col("billed").isNull() | F.col("_none") | (F.col("billed") != F.col("computed")))
             .select("order_id", "billed", "computed",
                     (F.col("billed") - F.col("computed")).cast("decimal(38,2)").alias("diff")))


def order_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Rule-violation counts for the raw orders and lines, one row per rule (0 if clean)."""
    t = ShopTables(spark, base)
    raw_orders, raw_lines = t.shop_orders, t.order_lines
    orders = raw_orders.repartition("order_id").distinct()
    lines = raw_lines.repartition("order_id").distinct()
    markets = small_dimension(t.markets.select("market_id", F.lit(True).alias("_known")))
    order_ids = orders.select("order_id").distinct()
    named = lines.select("order_id").distinct()
    first_ts = orders.groupBy("order_id").agg(F.min("order_ts").alias("_order_ts"))

    o = (orders.join(markets, "market_id", "left")
               .withColumn("_versions", F.count(F.lit(1)).over(Window.partitionBy("order_id"))))
    order_counts = o.agg(
        F.count(F.when(F.col("_known").isNull(), 1)).alias("unknown_market"),
        F.count(F.when(F.col("status") != norm_lower("status"), 1)).alias("nonstandard_status"),
        F.count_distinct(F.when(F.col("_versions") > 1, F.col("order_id"))).alias("conflicting_orders"),
        F.count(F.lit(1)).alias("_distinct_orders"))
    l_ = lines.join(first_ts.withColumn("_known", F.lit(True)), "order_id", "left")
    line_counts = l_.agg(
        F.count(F.when(F.col("_known").isNull(), 1)).alias("orphan_lines"),
        F.count(F.when(F.col("quantity") <= 0, 1)).alias("nonpositive_quantity"),
        F.count(F.when(F.col("unit_price").isNull(), 1)).alias("missing_unit_price"),
        F.count(F.when(F.col("ship_ts") < F.col("_order_ts"), 1)).alias("shipped_before_order"),
        F.count(F.lit(1)).alias("_distinct_lines"))
    without_lines = order_ids.join(named, "order_id", "left_anti").agg(
        F.count(F.lit(1)).alias("orders_without_lines"))
    raw_counts = raw_orders.agg(F.count(F.lit(1)).alias("_raw_orders")).crossJoin(
        raw_lines.agg(F.count(F.lit(1)).alias("_raw_lines")))
    x = order_counts.crossJoin(line_counts).crossJoin(without_lines).crossJoin(raw_counts)
    rules = [
        ("repeated_order_rows", F.col("_raw_orders") - F.col("_distinct_orders")),
        ("repeated_line_rows", F.col("_raw_lines") - F.col("_distinct_lines")),
        ("conflicting_orders", F.col("conflicting_orders")),
        ("unknown_market", F.col("unknown_market")),
        ("nonstandard_status", F.col("nonstandard_status")),
        ("orphan_lines", F.col("orphan_lines")),
        ("orders_without_lines", F.col("orders_without_lines")),
        ("nonpositive_quantity", F.col("nonpositive_quantity")),
        ("missing_unit_price", F.col("missing_unit_price")),
        ("shipped_before_order", F.col("shipped_before_order")),
    ]
    stack = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"),
                                         expr.cast("bigint").alias("n_rows"))
                                for name, expr in rules]))
    return x.select(stack.alias("_r")).select("_r.rule", "_r.n_rows")


def identity_email_groups(spark: SparkSession, base: str) -> DataFrame:
    """Normalised e-mail addresses shared by two or more current shoppers."""
    t = ShopTables(spark, base)
    cur = current_shoppers(t.shoppers).select("shopper_id", norm_lower("email").alias("email"))
    cur = cur.filter(F.col("email").isNotNull() & (F.col("email") != ""))
    agg = cur.groupBy("email").agg(
        F.count_distinct("shopper_id").alias("n_shoppers"),
        F.array_sort(F.collect_set("shopper_id")).alias("shopper_ids"))
    return agg.filter(F.col("n_shoppers") >= 2)


# ---------------------------------------------------------------- shoppers

def _versions(shoppers: DataFrame, normalise_email: bool) -> DataFrame:
    v = shoppers.select(*SHOPPER_COLUMNS)
    return v.withColumn("email", norm_lower("email")) if normalise_email else v


STATE = T.StructType([T.StructField("version", T.LongType()),
                      T.StructField("last_applied_date", T.StringType())])


def _read_state(spark: SparkSession, target: str) -> dict | None:
    """The newest complete commit record of a table; None only if nothing was ever committed."""
    try:
        rows = spark.read.schema(STATE).json(f"{target}/_state/*").collect()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return None
    return max((r.asDict() for r in rows), key=lambda r: r["version"], default=None)


def _write_state(spark: SparkSession, target: str, version: int, last_date: dt.date | None) -> None:
    """Commit a version with a record of its own, so a failed write leaves the earlier ones."""
    state = spark.createDataFrame([(version, last_date.isoformat() if last_date else None)], STATE)
    state.coalesce(1).write.mode("overwrite").json(f"{target}/_state/v{version}")


def read_current_table(spark: SparkSession, target: str) -> DataFrame | None:
    """The committed snapshot of a current-shopper table, or None if it has none yet."""
    state = _read_state(spark, target)
    if state is None:
        return None
    return spark.read.parquet(f"{target}/v{state['version']}")


def upsert_shoppers(spark: SparkSession, target: str, extract: DataFrame,
                    last_date: dt.date | None = None, normalise_email: bool = True) -> DataFrame:
    """Merge one extract into the current-shopper table at ``target``.

    A version replaces the stored row only if its updated_ts is greater, so
    applying extracts in any order or twice gives the same table.  The merged
    snapshot is checkpointed, written as a new version folder, and only then
    made current by adding a small commit record.
    """
    state = _read_state(spark, target)
    incoming = _versions(extract, normalise_email)
    if state is not None:
        incoming = spark.read.parquet(f"{target}/v{state['version']}").unionByName(incoming)
        if last_date is None and state.get("last_applied_date"):
            last_date = dt.date.fromisoformat(state["last_applied_date"])
    merged = latest_per_key(incoming, ["shopper_id"], "updated_ts").checkpoint()
    version = (state["version"] + 1) if state else 1
    _save(merged, f"{target}/v{version}")
    _write_state(spark, target, version, last_date)
    return spark.read.parquet(f"{target}/v{version}")


def current_shoppers_table(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Current shopper table (latest version per shopper_id, e-mail normalised)."""
    t = ShopTables(spark, base)
    target = _out(spark, out, "current_shoppers")
    return upsert_shoppers(spark, target, t.shoppers).select(*SHOPPER_COLUMNS)


def daily_changes(current: DataFrame | None, pending: DataFrame) -> DataFrame:
    """(applied_date, n_inserted, n_replaced): what each date's batch does to the table before it."""
    batches = pending.groupBy("shopper_id", utc_date("updated_ts").alias("applied_date")).agg(
        F.max("updated_ts").alias("updated_ts"))
    if current is not None:
        batches = batches.unionByName(current.select("shopper_id", "updated_ts"), allowMissingColumns=True)
    earlier = F.max("updated_ts").over(Window.partitionBy("shopper_id").orderBy("updated_ts").rowsBetween(
        Window.unboundedPreceding, -1))
    return (batches.withColumn("_earlier", earlier).filter("applied_date is not null").groupBy("applied_date")
                   .agg(F.count_if(F.col("_earlier").isNull()).alias("n_inserted"),
                        F.count_if(F.col("updated_ts") > F.col("_earlier")).alias("n_replaced")))


def upsert_shopper_updates(spark: SparkSession, base: str, out: str | None = None,
                           through: dt.date | None = None) -> DataFrame:
    """Apply the versioned extract day by day (UTC date of updated_ts) as upserts.

    A run applies every version that is newer than its shopper's row in the
    table, up to the date ``through`` (all by default), so versions that arrive
    late for a date already applied are not lost.  The state record keeps the
    last applied date.  A daily run merges its one date.  After a pause, the pending
    dates are merged in one pass, which equals one merge per date because the
    newest version always wins.  The log in ``_log`` has a row for every date
    either way (``daily_changes``).
    """
    t = ShopTables(spark, base)
    return apply_updates(spark, _out(spark, out, "upsert_shopper_updates"), t.shoppers, through)


def apply_updates(spark: SparkSession, target: str, extract: DataFrame, through: dt.date | None = None) -> DataFrame:
    """Apply the pending versions of ``extract`` to the table at ``target``; see :func:`upsert_shopper_updates`."""
    state = _read_state(spark, target)
    day = utc_date("updated_ts")
    pending, current = extract, read_current_table(spark, target)
    if through is not None:
        pending = pending.filter(day <= F.lit(through.isoformat()).cast("date"))
    if current is not None:
        held = current.select("shopper_id", F.col("updated_ts").alias("_held_ts"))
        pending = pending.join(held, "shopper_id", "left").filter(
            F.col("_held_ts").isNull() | (F.col("updated_ts") > F.col("_held_ts"))).drop("_held_ts")
    last = pending.agg(F.max(day).alias("d")).collect()[0]["d"]
    if last is None:
        if current is not None:
            return current.select(*SHOPPER_COLUMNS)
        return spark.createDataFrame([], SCHEMAS["shoppers"])
    if state and state.get("last_applied_date"):
        last = max(last, dt.date.fromisoformat(state["last_applied_date"]))
    # Written before the commit and under its number, so a run that fails here is simply repeated.
    _save(daily_changes(current, pending), f"{target}/_log/v{state['version'] + 1 if state else 1}")
    return upsert_shoppers(spark, target, pending, last,
                           normalise_email=False).select(*SHOPPER_COLUMNS)


def shopper_history_scd2(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Validity history of every shopper version (type-2 slowly changing dimension), kept in a table."""
    t = ShopTables(spark, base)
    return store_history(spark, _out(spark, out, "shopper_history_scd2"), t.shoppers)


HISTORY_SCHEMA = T.StructType([
    *[f for f in SCHEMAS["shoppers"].fields if f.name != "updated_ts"], T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()), T.StructField("is_current", T.BooleanType())])


def read_history(spark: SparkSession, target: str) -> DataFrame:
    """The committed history at ``target``: the newest row of each shopper's version."""
    state = _read_state(spark, target)
    key = ["shopper_id", "valid_from"]
    rows = read_output(spark, f"{target}/rows", T.StructType([*HISTORY_SCHEMA.fields, T.StructField("load", T.LongType())]))
    others = [c for c in HISTORY_SCHEMA.fieldNames() if c not in key]
    return (rows.filter(F.col("load") <= (state["version"] if state else 0)).groupBy(*key)
                .agg(F.max_by(F.struct(*others), "load").alias("_now")).select(*key, "_now.*")
                .select(*HISTORY_SCHEMA.fieldNames()))


def store_history(spark: SparkSession, target: str, versions: DataFrame) -> DataFrame:
    """Add shopper versions to the history table at ``target`` and return it.

    Versions may come in any order and repeatedly.  A load writes only new rows
    and those whose validity they change, such as the row that was current, to a
    folder of its own; stored rows are never rewritten.  The load counts once
    its commit record is there.
    """
    state = _read_state(spark, target)
    if not state:
        number, changes = 1, build_history(versions)
    else:
        number, changes = state["version"] + 1, history_changes(read_history(spark, target), versions).checkpoint()
        if changes.isEmpty():
            return read_history(spark, target)
    _save(changes, f"{target}/rows/load={number}")
    _write_state(spark, target, number, None)
    return read_history(spark, target)


def build_history(versions: DataFrame) -> DataFrame:
    """valid_from / valid_to / is_current for each distinct (shopper_id, updated_ts)."""
    v = versions.select(*SHOPPER_COLUMNS).dropDuplicates(["shopper_id", "updated_ts"])
    w = Window.partitionBy("shopper_id").orderBy("updated_ts")
    nxt = F.lead("updated_ts").over(w)
    return v.select("shopper_id", "email", "display_name", "market_id", "segment", "signup_ts",
                    F.col("updated_ts").alias("valid_from"), nxt.alias("valid_to"),
                    nxt.isNull().alias("is_current"))


def history_changes(history: DataFrame, new_versions: DataFrame) -> DataFrame:
    """Rows that new versions add to a history, and those that get another validity.

    Only shoppers with a version not yet known are looked at, as a late
    version may fall between older ones.
    """
    known = history.select("shopper_id", F.col("valid_from").alias("updated_ts"))
    fresh = new_versions.select(*SHOPPER_COLUMNS).join(known, ["shopper_id", "updated_ts"], "left_anti")
    earlier = history.join(fresh.select("shopper_id").distinct(), "shopper_id", "left_semi")
    return build_history(earlier.withColumnRenamed("valid_from", "updated_ts").select(*SHOPPER_COLUMNS)
                         .unionByName(fresh)).subtract(earlier.select(*HISTORY_SCHEMA.fieldNames()))


def extend_history(history: DataFrame, new_versions: DataFrame) -> DataFrame:
    """Add new versions to a history; the result equals one built from all versions at once."""
    changes = history_changes(history, new_versions)
    return history.join(changes.select("shopper_id", "valid_from"), ["shopper_id", "valid_from"], "left_anti").select(
        *HISTORY_SCHEMA.fieldNames()).unionByName(changes)


def orders_with_shopper_as_of(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write each order with its shopper's segment and market as they stood when it was placed.

    A shopper's validity intervals never overlap, so an order meets at most one
    version; guests, unknown shoppers and orders before a first version meet
    none and keep nulls.
    """
    t = ShopTables(spark, base)
    target = f"{_out(spark, out, 'orders_with_shopper_as_of')}/orders"
    versions = build_history(t.shoppers).select(
        "shopper_id", "segment", F.col("market_id").alias("home_market_id"),
        F.col("valid_from").alias("version_ts"), "valid_to")
    orders = orders_by_id(t.shop_orders, ["shopper_id", "order_ts"]).alias("o")
    valid = (F.col("order_ts") >= F.col("version_ts")) & (
        F.col("valid_to").isNull() | (F.col("order_ts") < F.col("valid_to")))
    placed = orders.join(versions.alias("v"), (F.col("o.shopper_id") == F.col("v.shopper_id")) & valid, "left")
    columns = ["order_id", "o.shopper_id", "order_ts", "segment", "home_market_id", "version_ts"]
    _save(placed.select(*columns), target)
    return spark.read.parquet(target)


def erase_shoppers(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Erase shoppers whose current e-mail ends in '.invalid' from every shop table.

    Shopper rows are removed; their orders keep the order with a null
    shopper_id and their events a null user_id.  Rewritten tables and an audit
    record go to ``out``; the result counts changed rows per table.
    """
    t = ShopTables(spark, base)
    out = _out(spark, out, "erase_shoppers")
    erased = (current_shoppers(t.shoppers)
              .filter(norm_lower("email").endswith(".invalid"))
              .select("shopper_id").withColumn("_erase", F.lit(True))).checkpoint()

    shoppers = t.shoppers.join(erased, "shopper_id", "left")
    orders = t.shop_orders.join(erased, "shopper_id", "left")
    events = t.web_events.join(erased.withColumnRenamed("shopper_id", "user_id"), "user_id", "left")
    hit = F.col("_erase").isNotNull()
    _save(shoppers.filter(~hit).select(*SHOPPER_COLUMNS), f"{out}/shoppers")
    _save(orders.withColumn("shopper_id", F.when(~hit, F.col("shopper_id")).cast("bigint"))
                .select(*ORDER_COLUMNS), f"{out}/shop_orders")
    _save(events.withColumn("user_id", F.when(~hit, F.col("user_id")).cast("bigint"))
                .select(*EVENT_COLUMNS), f"{out}/web_events")
    counts = [df.agg(F.lit(name).alias("table_name"),
                     F.count(F.when(hit, 1)).cast("bigint").alias("n_rows_changed"))
              for name, df in (("shoppers", shoppers), ("shop_orders", orders),
                               ("web_events", events))]
    report = reduce(DataFrame.unionByName, counts).checkpoint()
    audit = report.crossJoin(erased.agg(F.count(F.lit(1)).alias("n_ids"))).withColumn(
        "requested_at", F.current_timestamp())
    audit.write.mode("append").parquet(f"{out}/_audit")
    return report


def events_by_day_backfill(spark: SparkSession, base: str, out: str | None = None,
                           until: dt.datetime | None = None) -> DataFrame:
    """Write clean events partitioned by event date, rewriting only days touched by new arrivals.

    The state record holds the latest ingest_ts already processed.  A run
    picks up rows that arrived after it (up to ``until``), finds the event
    dates they touch, recomputes exactly those dates from every delivery so
    far and overwrites only those partitions.  Returns the per-day summary of
    the written table.
    """
    t = ShopTables(spark, base)
    out = _out(spark, out, "events_by_day_backfill")
    raw = t.web_events
    if until is not None:
        raw = raw.filter(F.col("ingest_ts") <= F.lit(until.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp"))
    # Marks are microseconds since 1970, which no time zone shifts.  The highest one is current.
    try:
        marks = spark.read.schema("last_ingest_us bigint").json(f"{out}/_state")
        state = marks.agg(F.max("last_ingest_us")).first()[0]
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        state = None
    arrived = raw if state is None else raw.filter(F.col("ingest_ts") > F.timestamp_micros(F.lit(state)))
    if state is None:
        # First run: every day is new, so all events are written.
        events = clean_events(raw).withColumn("event_date", utc_date("event_ts"))
    else:
        touched = small_dimension(
            arrived.select(utc_date("event_ts").alias("event_date")).distinct().checkpoint())
        # Copies of an event share its event_ts, so only the touched days' deliveries are read.
        first, last = touched.agg(F.min("event_date"), F.max("event_date")).first()
        first, last = (F.lit(d).cast("date") for d in (first, last))
        span = raw.filter((F.col("event_ts") >= first.cast("timestamp"))
                          & (F.col("event_ts") < F.date_add(last, 1).cast("timestamp")))
        events = clean_events(span.withColumn("event_date", utc_date("event_ts")).join(touched, "event_date", "left_semi"))
    new_mark = arrived.agg(F.max(F.unix_micros("ingest_ts"))).first()[0]
    if new_mark is not None:
        (events.select(*EVENT_COLUMNS, "event_date").hint("rebalance", "event_date").write.mode("overwrite")
               .option("partitionOverwriteMode", "dynamic")
               .partitionBy("event_date").parquet(f"{out}/events"))
        spark.createDataFrame([(new_mark,)], "last_ingest_us bigint").coalesce(1).write.mode("append").json(
            f"{out}/_state")
    written = read_output(spark, f"{out}/events", SCHEMAS["web_events"]).withColumn(
        "event_date", utc_date("event_ts"))
    late = utc_date("ingest_ts") > F.col("event_date")
    return written.groupBy(F.col("event_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_events"), F.count(F.when(late, 1)).alias("n_late"),
        F.max("ingest_ts").alias("last_ingest_ts"))


def keyed_token(key: str | F.Column, text: F.Column) -> F.Column:
    """HMAC-SHA-256 of a text under the padded inner and outer keys in the struct ``key``, in hex."""
    pads = F.col(key) if isinstance(key, str) else key
    inner = F.unhex(F.sha2(F.concat(pads["inner"], F.encode(text, "UTF-8")), 256))
    return F.sha2(F.concat(pads["outer"], inner), 256)


def shareable_events(spark: SparkSession, base: str, key: bytes | None = None,
                     out: str | None = None) -> DataFrame:
    """Publish clean events without personal data; keyed tokens stand for users and devices.

    The same ``key`` gives the same tokens on every run, so keep it secret
    and outside the output.  Without one, a random key is used once and
    forgotten: visitors stay distinguishable within that publication only.
    The key reaches the tasks as a one-row table, which keeps it out of
    query plans and event logs.
    """
    t = ShopTables(spark, base)
    target = f"{_out(spark, out, 'shareable_events')}/events"
    secret = key if key is not None else secrets.token_bytes(32)
    if not secret:
        raise ValueError("the key must not be empty")
    block = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    pads = spark.createDataFrame([((bytes(b ^ 0x36 for b in block), bytes(b ^ 0x5C for b in block)),)],
                                 "_key struct<inner: binary, outer: binary>")
    events = clean_events(t.web_events).crossJoin(F.broadcast(pads)).select(
        "event_id",
        keyed_token("_key", F.concat(F.lit("user:"), F.col("user_id").cast("string"))).alias("user_token"),
        keyed_token("_key", F.concat(F.lit("device:"), F.col("device_id"))).alias("device_token"),
        "event_type", "event_ts", url_path("page_url").alias("path"), "product_id", "value")
    _save(events, target)
    return spark.read.parquet(target)
