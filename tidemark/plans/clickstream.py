"""Clickstream reports over the deduplicated web events.

All reports start from :func:`tidemark.plans.common.clean_events` (one row per
event_id, the earliest-arriving copy).  The scripted bulk account sends about
a tenth of all events, so nothing here partitions a window by user alone:
per-user work is either an aggregation (combined map-side) or goes through
the bucketed sessioniser.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import (json_object, nfc, norm_lower, raw_search_term, safe_ratio,
                                        seconds_between, url_path, utc_date, variant_field)
from tidemark.operators.graph import with_previous
from tidemark.operators.quantiles import nearest_rank
from tidemark.operators.ranking import top_k
from tidemark.operators.sessions import carry_forward, session_rollup
from tidemark.plans.common import clean_events, orders_by_id
from tidemark.sources.tables import ShopTables

FUNNEL_STEPS = ("page_view", "add_to_cart", "purchase")


def _events(spark: SparkSession, base: str, where=None) -> DataFrame:
    return clean_events(ShopTables(spark, base).web_events, where)


def daily_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day and event type: events, users, anonymous events, value, malformed props."""
    ev = _events(spark, base)
    return ev.groupBy(utc_date("event_ts").alias("day"), "event_type").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("user_id").alias("n_users"),
        F.count(F.when(F.col("user_id").isNull(), 1)).alias("n_anonymous"),
        F.sum("value").alias("total_value"),
        F.count(F.when(json_object("props").isNull(), 1)).alias("n_bad_props"))


def _user_sessions(ev: DataFrame) -> DataFrame:
    purchase = (F.col("event_type") == "purchase").cast("long")
    return session_rollup(ev, "user_id", "event_ts",
                          measures={"n_purchases": (purchase, "sum")})


def user_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Sessions of known users, split at pauses longer than 30 minutes."""
    return _user_sessions(_events(spark, base)).select(
        "user_id", "session_start", "session_end", "n_events", "n_purchases")


def device_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Sessions per device (anonymous visits included), split at pauses over 30 minutes."""
    s = session_rollup(_events(spark, base), "device_id", "event_ts",
                       measures={"n_users": (F.col("user_id"), "distinct")})
    return s.withColumn("is_bounce", F.col("n_events") == 1)


def _session_lengths(ev: DataFrame) -> DataFrame:
    return _user_sessions(ev).select(
        utc_date("session_start").alias("day"), "n_events",
        seconds_between("session_end", "session_start").alias("length_s"))


def daily_session_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per day: known-user sessions, bounce rate and nearest-rank median length."""
    lengths = _session_lengths(_events(spark, base))
    counts = lengths.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.count(F.when(F.col("n_events") == 1, 1)).alias("_bounces"))
    med = nearest_rank(lengths, ["day"], "length_s", {"median_seconds": 0.5})
    return counts.join(med.drop("n"), "day", "left").select(
        "day", "n_sessions", safe_ratio(F.col("_bounces"), F.col("n_sessions")).alias("bounce_rate"),
        "median_seconds")


def approx_session_length_quantiles(spark: SparkSession, base: str,
                                    accuracy: int = 10_000) -> DataFrame:
    """Per day: sessions and approximate quartiles and p99 of session length (seconds).

    ``percentile_approx`` keeps a bounded sketch per day; its rank error is at
    most n / accuracy, i.e. 0.01% of the day's sessions at the default.
    """
    lengths = _session_lengths(_events(spark, base))
    q = F.percentile_approx("length_s", [0.25, 0.5, 0.75, 0.99], accuracy)
    agg = lengths.groupBy("day").agg(F.count(F.lit(1)).alias("n_sessions"), q.alias("_q"))
    return agg.select("day", "n_sessions", *[F.col("_q")[i].alias(name) for i, name in
                                            enumerate(("p25", "p50", "p75", "p99"))])


def daily_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Users per day reaching view → add-to-cart → purchase, each step strictly after the last."""
    ev = (_events(spark, base)
          .filter(F.col("user_id").isNotNull() & F.col("event_type").isin(*FUNNEL_STEPS))
          .select("user_id", utc_date("event_ts").alias("day"), "event_type", "event_ts"))
    keys = ["user_id", "day"]
    reached = ev.filter(F.col("event_type") == FUNNEL_STEPS[0]).groupBy(*keys).agg(
        F.min("event_ts").alias("_at"))
    per_step = [reached.select("day", "user_id", F.lit(1).alias("step"))]
    for step, kind in enumerate(FUNNEL_STEPS[1:], start=2):
        reached = (ev.filter(F.col("event_type") == kind).join(reached, keys)
                     .filter(F.col("event_ts") > F.col("_at"))
                     .groupBy(*keys).agg(F.min("event_ts").alias("_at")))
        per_step.append(reached.select("day", "user_id", F.lit(step).alias("step")))
    counts = per_step[0]
    for extra in per_step[1:]:
        counts = counts.unionByName(extra)
    counts = counts.groupBy("day", "step").agg(F.count(F.lit(1)).alias("n_users"))
    names = F.array(*[F.struct(F.lit(i + 1).alias("step"), F.lit(n).alias("step_name"))
                      for i, n in enumerate(FUNNEL_STEPS)])
    grid = (counts.filter(F.col("step") == 1).select("day")
                  .select("day", F.explode(names).alias("_s"))
                  .select("day", "_s.step", "_s.step_name"))
    return grid.join(counts, ["day", "step"], "left").select(
        "day", F.col("step").cast("int"), "step_name",
        F.coalesce("n_users", F.lit(0)).cast("bigint").alias("n_users"))


def cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Active users per first-seen date and days since that date."""
    ev = _events(spark, base).filter(F.col("user_id").isNotNull())
    active = ev.select("user_id", utc_date("event_ts").alias("day")).distinct()
    cohort = active.groupBy("user_id").agg(F.min("day").alias("cohort_date"))
    x = active.join(cohort, "user_id")
    return (x.groupBy("cohort_date", F.datediff("day", "cohort_date").alias("day_offset"))
             .agg(F.count(F.lit(1)).alias("n_users")))


def top_search_terms(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The k most frequent normalised search terms per UTC day.

    Searches are first reduced to (day, raw term, user) counts; Unicode NFC
    normalisation (a Python step) then runs once per distinct raw term, not
    once per search event.
    """
    ev = _events(spark, base).filter(F.col("event_type") == "search")
    per = (ev.select(utc_date("event_ts").alias("day"), raw_search_term("page_url").alias("_raw"),
                     "user_id")
             .filter(F.col("_raw").isNotNull())
             .groupBy("day", "_raw", "user_id").agg(F.count(F.lit(1)).alias("_n")))
    terms = per.select("_raw").distinct().withColumn("term", nfc(F.col("_raw")))
    counts = (per.join(terms, "_raw").groupBy("day", "term")
                 .agg(F.sum("_n").alias("n_searches"), F.count_distinct("user_id").alias("n_users")))
    ranked = top_k(counts, ["day"], [F.col("n_searches").desc(), F.col("term")], k)
    return ranked.select("day", F.col("rank").cast("int"), "term", "n_searches", "n_users")


def top_pages(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k most viewed page paths (query string and fragment removed) per UTC day."""
    ev = _events(spark, base, F.col("event_type") == "page_view")
    counts = (ev.select(utc_date("event_ts").alias("day"), url_path("page_url").alias("path"),
                        "device_id")
                .groupBy("day", "path")
                .agg(F.count(F.lit(1)).alias("n_views"),
                     F.count_distinct("device_id").alias("n_devices")))
    ranked = top_k(counts, ["day"], [F.col("n_views").desc(), F.col("path")], k)
    return ranked.select("day", F.col("rank").cast("int"), "path", "n_views", "n_devices")


def product_conversion(spark: SparkSession, base: str) -> DataFrame:
    """Views, cart adds, purchases, revenue and view-to-purchase rate per product."""
    t = ShopTables(spark, base)
    ev = clean_events(t.web_events).filter(F.col("product_id").isNotNull())
    kind = F.col("event_type")
    per = ev.groupBy("product_id").agg(
        F.count(F.when(kind == "page_view", 1)).alias("n_views"),
        F.count(F.when(kind == "add_to_cart", 1)).alias("n_carts"),
        F.count(F.when(kind == "purchase", 1)).alias("n_purchases"),
        F.sum(F.when(kind == "purchase", F.col("value"))).alias("revenue"))
    x = per.join(t.products.select("product_id", "brand"), "product_id", "left")
    return x.select("product_id", "brand", "n_views", "n_carts", "n_purchases", "revenue",
                    safe_ratio(F.col("n_purchases"), F.col("n_views")).alias("view_to_purchase"))


def cart_abandonment(spark: SparkSession, base: str) -> DataFrame:
    """Known user-days with an add-to-cart and no purchase."""
    ev = _events(spark, base).filter(F.col("user_id").isNotNull()
                                     & F.col("event_type").isin("add_to_cart", "purchase"))
    cart = F.col("event_type") == "add_to_cart"
    per = ev.groupBy("user_id", utc_date("event_ts").alias("day")).agg(
        F.count(F.when(cart, 1)).alias("n_cart_adds"),
        F.max(F.when(cart, F.col("event_ts"))).alias("last_cart_ts"),
        F.count(F.when(~cart, 1)).alias("_buys"))
    return per.filter((F.col("n_cart_adds") > 0) & (F.col("_buys") == 0)).drop("_buys")


def ab_test_conversion(spark: SparkSession, base: str) -> DataFrame:
    """Purchase conversion of known users per A/B variant, with a two-proportion z score."""
    ev = _events(spark, base).filter(F.col("user_id").isNotNull())
    ev = ev.withColumn("_props", json_object("props"))
    ab = variant_field(F.col("_props"), "$.ab", "string")
    first = (ev.select("user_id", F.struct("event_ts", "event_id", ab.alias("ab")).alias("_e"))
               .filter(F.col("_e.ab").isNotNull())
               .groupBy("user_id").agg(F.min("_e").alias("_e"))
               .select("user_id", F.col("_e.ab").alias("variant")))
    buyers = (ev.filter(F.col("event_type") == "purchase").select("user_id").distinct()
                .withColumn("_buyer", F.lit(1)))
    per = (first.join(buyers, "user_id", "left").groupBy("variant")
                .agg(F.count(F.lit(1)).alias("n_users"), F.count("_buyer").alias("n_buyers"))
                .withColumn("rate", safe_ratio(F.col("n_buyers"), F.col("n_users"))))
    everything = Window.partitionBy()
    n_all = F.sum("n_users").over(everything)
    pooled = F.sum("n_buyers").over(everything) / n_all
    other_rate = (F.sum(F.col("n_buyers")).over(everything) - F.col("n_buyers")) / (n_all - F.col("n_users"))
    other_n = n_all - F.col("n_users")
    se = F.sqrt(pooled * (1 - pooled) * (1 / F.col("n_users") + 1 / other_n))
    z = F.when((F.count(F.lit(1)).over(everything) == 2) & (se != 0),
               (F.col("rate") - other_rate) / se)
    return per.select("variant", "n_users", "n_buyers", "rate", z.alias("z"))


def hourly_error_rate(spark: SparkSession, base: str) -> DataFrame:
    """Share of error events per UTC hour."""
    ev = _events(spark, base)
    agg = ev.groupBy(F.date_trunc("hour", "event_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(F.col("event_type") == "error", 1)).alias("n_errors"))
    return agg.withColumn("error_rate", safe_ratio(F.col("n_errors"), F.col("n_events")))


def scripted_accounts(spark: SparkSession, base: str, per_minute: int = 30,
                      max_share: float = 0.01) -> DataFrame:
    """Users with more than ``per_minute`` events in some minute or over ``max_share`` of all events."""
    ev = _events(spark, base)
    total = ev.agg(F.count(F.lit(1)).alias("_total"))
    minutes = (ev.filter(F.col("user_id").isNotNull())
                 .groupBy("user_id", F.date_trunc("minute", "event_ts").alias("_m"))
                 .agg(F.count(F.lit(1)).alias("_c")))
    users = minutes.groupBy("user_id").agg(F.sum("_c").alias("n_events"),
                                           F.max("_c").alias("max_per_minute"))
    x = users.crossJoin(F.broadcast(total)).withColumn(
        "share", F.col("n_events") / F.col("_total").cast("double"))
    return (x.filter((F.col("max_per_minute") > per_minute) | (F.col("share") > max_share))
             .select("user_id", F.col("n_events").cast("bigint"), "max_per_minute", "share"))


def ingest_delay_profile(spark: SparkSession, base: str) -> DataFrame:
    """How late events arrive, per UTC event day, plus how many repeated deliveries there were."""
    raw = ShopTables(spark, base).web_events
    copies = raw.groupBy("event_id").agg(F.count(F.lit(1)).alias("_copies"))
    ev = clean_events(raw).join(copies, "event_id")
    delay_us = F.unix_micros("ingest_ts") - F.unix_micros("event_ts")
    return ev.groupBy(utc_date("event_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(delay_us > 300 * 1_000_000, 1)).alias("n_over_5min"),
        F.count(F.when(delay_us > 86_400 * 1_000_000, 1)).alias("n_over_1day"),
        F.max(F.floor(delay_us / 1_000_000)).cast("bigint").alias("max_delay_s"),
        F.sum(F.col("_copies") - 1).cast("bigint").alias("n_repeats"))


def revenue_by_referrer(spark: SparkSession, base: str) -> DataFrame:
    """Clickstream purchase revenue per traffic source (props.ref) and A/B variant (props.ab)."""
    ev = (_events(spark, base).filter(F.col("event_type") == "purchase")
          .withColumn("_props", json_object("props")))
    v = F.col("_props")
    x = ev.select(F.coalesce(variant_field(v, "$.ref", "string"), F.lit("unknown")).alias("ref"),
                  F.coalesce(variant_field(v, "$.ab", "string"), F.lit("unknown")).alias("ab"),
                  "user_id", "value")
    return x.groupBy("ref", "ab").agg(
        F.count(F.lit(1)).alias("n_purchases"),
        F.count_distinct("user_id").alias("n_buyers"),
        F.sum("value").alias("revenue"))


def view_to_order_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Per order day: the share of orders that followed a product view within 24 hours.

    A view counts from exactly 24 hours before the order up to, but not at, its
    time.  Such a view lies on the order's day or the day before, and there
    the day's first or last view decides; so views shrink to one row per
    shopper and day before the join, however busy an account is.
    """
    t = ShopTables(spark, base)
    viewed = (norm_lower("event_type") == "page_view") & F.col("product_id").isNotNull()
    views = (t.web_events.filter(viewed & F.col("user_id").isNotNull())
                         .groupBy(F.col("user_id").alias("shopper_id"), utc_date("event_ts").alias("_on"))
                         .agg(F.min("event_ts").alias("_first"), F.max("event_ts").alias("_last")))
    orders = orders_by_id(t.shop_orders, ["shopper_id", "order_ts"]).withColumn("day", utc_date("order_ts"))
    nearby = (orders.filter(F.col("shopper_id").isNotNull())
                    .withColumn("_on", F.explode(F.array("day", F.date_sub("day", 1))))
                    .join(views, ["shopper_id", "_on"])
                    .filter((F.col("_first") < F.col("order_ts"))
                            & (F.col("_last") >= F.col("order_ts") - F.expr("interval 24 hours"))))
    attributed = nearby.select("order_id", "day").distinct().groupBy("day").agg(
        F.count(F.lit(1)).alias("_n"))
    return (orders.groupBy("day").agg(F.count(F.lit(1)).alias("n_orders")).join(attributed, "day", "left")
                  .withColumn("n_attributed", F.coalesce("_n", F.lit(0)).cast("bigint"))
                  .select("day", "n_orders", "n_attributed",
                          safe_ratio(F.col("n_attributed"), F.col("n_orders")).alias("share")))


def sliding_active_users(spark: SparkSession, base: str) -> DataFrame:
    """Distinct known users and events in one-hour windows starting every quarter hour.

    Events are first reduced to one row per (quarter hour, user); only those
    rows are fanned out to the four windows that contain each quarter.
    """
    ev = _events(spark, base).filter(F.col("user_id").isNotNull())
    quarter = F.window("event_ts", "15 minutes").start
    per_q = ev.groupBy(quarter.alias("_q"), "user_id").agg(F.count(F.lit(1)).alias("_n"))
    starts = F.explode(F.array(*[F.col("_q") - F.expr(f"interval {15 * i} minutes")
                                 for i in range(4)]))
    fanned = per_q.select(starts.alias("window_start"), "user_id", "_n")
    return fanned.groupBy("window_start").agg(
        F.count_distinct("user_id").alias("n_users"), F.sum("_n").cast("bigint").alias("n_events"))


def approx_distinct(df: DataFrame, group: str, value: str, name: str = "n_est",
                    extra: tuple = ()) -> DataFrame:
    """Per group: a distinct-count estimate of ``value`` plus ``extra`` aggregates.

    One sketch per group, combined before the shuffle.  It holds few values
    exactly and grows with them; at 2^14 buckets its standard error stays
    under 1% for groups of any size.
    """
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg(value, F.lit(14)))
    return df.groupBy(group).agg(sketch.cast("double").alias(name), *extra)


def approx_daily_users(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day: exact known-user events and an estimate of distinct users."""
    ev = (_events(spark, base).filter(F.col("user_id").isNotNull())
          .select(utc_date("event_ts").alias("day"), "user_id"))
    out = approx_distinct(ev, "day", "user_id", name="n_users_est",
                          extra=(F.count(F.lit(1)).alias("n_events"),))
    return out.select("day", "n_users_est", "n_events")


def approx_page_reach(spark: SparkSession, base: str) -> DataFrame:
    """Per page path: exact views and an estimate of distinct devices."""
    ev = (_events(spark, base, F.col("event_type") == "page_view")
          .select(url_path("page_url").alias("path"), "device_id"))
    out = approx_distinct(ev, "path", "device_id", name="n_devices_est",
                          extra=(F.count(F.lit(1)).alias("n_views"),))
    return out.select("path", "n_views", "n_devices_est")


def approx_top_products(spark: SparkSession, base: str, k: int = 50) -> DataFrame:
    """The k most purchased products per UTC day from clickstream purchases.

    Counting per (day, product) is a map-side-combined aggregation whose
    shuffle is bounded by distinct (day, product) pairs, so exact counts cost
    no more than a sketch here and the estimate carries zero error.
    """
    ev = _events(spark, base).filter((F.col("event_type") == "purchase")
                                     & F.col("product_id").isNotNull())
    counts = ev.groupBy(utc_date("event_ts").alias("day"), "product_id").agg(
        F.count(F.lit(1)).alias("n_est"))
    ranked = top_k(counts, ["day"], [F.col("n_est").desc(), F.col("product_id")], k)
    return ranked.select("day", F.col("rank").cast("int"), "product_id", "n_est")


def stratified_event_sample(spark: SparkSession, base: str, fraction: float = 0.01,
                            seed: int = 7) -> DataFrame:
    """Each clean event kept independently with probability ``fraction``.

    The draw is a hash of (event_id, seed), so it is reproducible regardless
    of partitioning or task retries, and every event type is sampled at the
    same rate.
    """
    ev = _events(spark, base)
    u = (F.xxhash64("event_id", F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
         / F.lit(float(1 << 53)))
    return ev.filter(u < fraction).select("event_id", "user_id", "event_type", "event_ts",
                                          "product_id", "value")


def parse_event_props(spark: SparkSession, base: str) -> DataFrame:
    """Typed fields of each event's JSON props, with a validity flag."""
    ev = _events(spark, base).withColumn("_props", json_object("props"))
    v = F.col("_props")
    return ev.select("event_id", v.isNotNull().alias("props_ok"),
                     variant_field(v, "$.ref", "string").alias("ref"),
                     variant_field(v, "$.pos", "int").alias("pos"),
                     variant_field(v, "$.ab", "string").alias("ab"),
                     variant_field(v, "$.cart", "array<bigint>").alias("cart"))


def search_outcomes(events: DataFrame, minutes: int = 30) -> DataFrame:
    """One row per search: its raw term and whether a view, cart add or purchase belongs to it.

    An event belongs to the latest earlier search of its device, at most
    ``minutes`` old.  Such a search lies in the event's own time bucket of
    that length or in the one before, so every search is also handed to the next
    bucket, and a busy device is spread over its buckets.
    """
    width = minutes * 60_000_000
    x = events.select("device_id", "event_type", "event_id", F.unix_micros("event_ts").alias("_at"),
                      F.when(F.col("event_type") == "search", raw_search_term("page_url")).alias("_raw"))
    bucket = F.floor(F.col("_at") / width).cast("bigint")
    is_search = F.coalesce(F.col("event_type") == "search", F.lit(False))
    x = x.withColumn("_search", is_search).filter(F.col("_search") | F.col("device_id").isNotNull()).withColumn(
        "_b", F.explode(F.when(F.col("_search"), F.array(bucket, bucket + 1)).otherwise(F.array(bucket))))
    earlier = (Window.partitionBy("device_id", "_b").orderBy("_at")
                     .rangeBetween(Window.unboundedPreceding, -1))
    this = F.struct("_at", "event_id", "_raw")
    x = x.withColumn("_last", F.when(F.col("_search"), this).otherwise(
        F.max(F.when(F.col("_search"), this)).over(earlier)))
    followed = {name: F.max(~F.col("_search") & F.coalesce(F.col("event_type") == step, F.lit(False))).alias(name)
                for name, step in zip(("viewed", "carted", "bought"), FUNNEL_STEPS)}
    return (x.filter(F.col("_at") - F.col("_last._at") <= width)
             .groupBy(F.col("_last.event_id").alias("event_id"), F.col("_last._raw").alias("_raw"))
             .agg(*followed.values()))


def search_effectiveness(spark: SparkSession, base: str) -> DataFrame:
    """Per search term: searches, and how many led to a page view, a cart add or a purchase.

    Unicode normalisation runs once per distinct raw term, after counting.
    """
    found = search_outcomes(_events(spark, base)).filter(F.col("_raw").isNotNull())
    counts = {"n_viewed": "viewed", "n_carted": "carted", "n_bought": "bought"}
    per_raw = found.groupBy("_raw").agg(F.count(F.lit(1)).alias("n_searches"),
                                        *[F.count_if(flag).alias(name) for name, flag in counts.items()])
    return (per_raw.withColumn("term", nfc(F.col("_raw"))).groupBy("term")
                   .agg(*[F.sum(name).alias(name) for name in ("n_searches", *counts)]))


def checkout_journeys(spark: SparkSession, base: str, pause_minutes: int = 30) -> DataFrame:
    """Each checkout from its first cart add to purchase or abandonment, with the errors on the way.

    A shopper's events are cut behind every purchase and before every event
    that follows a long pause; a part with a cart add is a checkout from that
    add on.  Every event learns the start of its part and the latest cart add from
    the hours before it, so a busy shopper's events are spread over many tasks.
    """
    t = ShopTables(spark, base)
    events = clean_events(t.web_events.select("event_id", "user_id", "event_type", "event_ts", "ingest_ts"))
    order = ("user_id", "event_ts", "event_id")
    steps = with_previous(events.filter(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull()), *order, ["event_type"])
    here, kind = F.struct("event_ts", "event_id"), F.col("event_type")
    starts = (F.col("prev_event_ts").isNull() | (F.col("prev_event_type") == "purchase")
              | (seconds_between("event_ts", "prev_event_ts") > 60 * pause_minutes))
    told = carry_forward(steps.select(*order, "event_type", F.coalesce(starts, F.lit(False)).alias("starts")), *order, {
        "part": F.when(F.col("starts"), here), "added": F.when(kind == "add_to_cart", here)})
    return (told.filter(F.col("added") >= F.col("part")).groupBy("user_id", "part")
                .agg(F.min(here).alias("first"), F.max("event_ts").alias("end_ts"),
                     F.count_if(kind == "error").alias("n_errors"),
                     (F.count_if(kind == "purchase") > 0).alias("bought"))
                .select(F.col("first.event_id").alias("start_event_id"), "user_id",
                        F.col("first.event_ts").alias("start_ts"), "end_ts", "n_errors", "bought"))
