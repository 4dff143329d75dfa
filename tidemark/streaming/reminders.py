"""Reminders of carts left alone, as a stream with a timer per shopper.

Events arrive out of order, so each shopper's state holds the events that an
earlier one may still precede, and the open cart up to them.  The watermark
says which events are settled; a timer wakes the shopper's state when the next
event settles or the cart has been quiet for long enough.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark.functions.columns import norm_lower
from tidemark.session import run_folder
from tidemark.sources.tables import read_output
from tidemark.streaming.jobs import (_await, _start, _table_source, batch_partition_sink, default_state_partitions,
                                     open_aggregation_state, read_stream)

HOUR = 3_600_000_000  # in microseconds, as all times here
QUIET = 2 * HOUR
REMINDER_SCHEMA = "user_id bigint, cart_start timestamp, reminder_ts timestamp, product_ids array<bigint>"
RAW_SCHEMA = "user_id bigint, start_us bigint, due_us bigint, product_ids array<bigint>"
# The open cart (no products and a start of -1: none), and the events not yet settled.
STATE_SCHEMA = ("start_us bigint, last_us bigint, products array<bigint>, "
                "waiting_us array<bigint>, waiting_id array<bigint>, waiting_buys array<boolean>, "
                "waiting_product array<bigint>, waiting_arrived array<bigint>")
NO_CART = (-1, -1, ())

Event = tuple[int, int, bool, int, int]  # time, event id, whether a purchase, product or -1, arrival
Cart = tuple[int, int, tuple[int, ...]]  # first and latest time, products


def follow_cart(cart: Cart, events: Iterable[Event], settled: float) -> tuple[Cart, list[tuple[int, int, list[int]]]]:
    """Run a shopper's ordered events; (open cart, reminders as start, due time and products).

    No event up to ``settled`` is still to come.
    """
    due = []

    def close() -> None:
        due.append((cart[0], cart[1] + QUIET, sorted(set(cart[2]))))

    for time, _, buys, product, _ in events:
        if cart != NO_CART and time > cart[1] + QUIET:
            close()
            cart = NO_CART
        if buys:
            cart = NO_CART
        else:
            start, held = (time, ()) if cart == NO_CART else (cart[0], cart[2])
            cart = (start, time, held if product < 0 or product in held else (*held, product))
    if cart != NO_CART and cart[1] + QUIET <= settled:
        close()
        cart = NO_CART
    return cart, due


def _remind(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    cart, waiting = NO_CART, {}
    if state.exists:
        start, last, products, *held = state.get
        cart = (start, last, tuple(products))
        waiting = {event[1]: event for event in zip(*held)}
    for frame in frames:
        for event in zip(*(frame[c].tolist() for c in ("event_us", "event_id", "buys", "product", "arrived"))):
            if event[1] not in waiting or event[4] < waiting[event[1]][4]:  # the first copy counts
                waiting[event[1]] = event
    settled = state.getCurrentWatermarkMs() * 1000
    ordered = sorted(waiting.values())
    ready = [event for event in ordered if event[0] <= settled]
    cart, due = follow_cart(cart, ready, settled)
    later = ordered[len(ready):]
    if cart == NO_CART and not later:
        state.remove()
    else:
        state.update((cart[0], cart[1], list(cart[2]), *([e[i] for e in later] for i in range(5))))
        wake = min([event[0] for event in later[:1]] + [cart[1] + QUIET] * (cart != NO_CART))
        state.setTimeoutTimestamp(max(wake, settled) // 1000 + 1)
    yield pd.DataFrame([(key[0], *row) for row in due], columns=["user_id", "start_us", "due_us", "product_ids"])


def cart_reminders(events: DataFrame) -> DataFrame:
    """One row per cart that no event of its shopper followed within two hours.

    ``events`` is a stream in order of arrival.  Cart adds and purchases of known
    shoppers count if they arrive within an hour; the watermark trails by a minute more, so
    none of them is late.  Repeats go before the events are chosen, so that the first
    copy decides whether an event counts.
    """
    kind = norm_lower("event_type")
    counted = (events.select("event_id", "user_id", "event_type", "event_ts", "ingest_ts", "product_id")
                     .withWatermark("event_ts", "61 minutes").dropDuplicatesWithinWatermark(["event_id"])
                     .filter(F.col("user_id").isNotNull() & kind.isin("add_to_cart", "purchase")
                             & (F.unix_micros("ingest_ts") <= F.unix_micros("event_ts") + HOUR))
                     .select("user_id", "event_ts", F.unix_micros("event_ts").alias("event_us"), "event_id",
                             (kind == "purchase").alias("buys"), F.coalesce("product_id", F.lit(-1)).alias("product"),
                             F.unix_micros("ingest_ts").alias("arrived")))
    return counted.groupBy("user_id").applyInPandasWithState(
        _remind, RAW_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)


def _as_reminders(raw: DataFrame) -> DataFrame:
    return raw.select("user_id", F.timestamp_micros("start_us").alias("cart_start"),
                      F.timestamp_micros("due_us").alias("reminder_ts"), "product_ids")


def open_carts(spark: SparkSession, checkpoint: str) -> DataFrame | None:
    """Reminders of the carts that the stream's state still holds, as if no event followed."""
    held = open_aggregation_state(spark, checkpoint, "applyInPandasWithState")
    if held is None:
        return None
    if "groupState" in held.columns:
        held = held.select("user_id", "groupState.*")

    def finish(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for row in frame.itertuples():
                events = zip(row.waiting_us, row.waiting_id, row.waiting_buys, row.waiting_product,
                             row.waiting_arrived)
                _, due = follow_cart((row.start_us, row.last_us, tuple(row.products)), events, float("inf"))
                found += [(row.user_id, *reminder) for reminder in due]
            yield pd.DataFrame(found, columns=["user_id", "start_us", "due_us", "product_ids"])

    return _as_reminders(held.mapInPandas(finish, RAW_SCHEMA))


def run_cart_reminders(spark: SparkSession, source: str, out: str, checkpoint: str, glob: str | None = None,
                       max_files_per_trigger: int | None = None, state_partitions: int | None = None,
                       close_at_end: bool = False) -> DataFrame:
    """Write the reminders that are due from everything that has landed, each once, and return all.

    With ``close_at_end`` the input has ended for good: open carts are reminded of as well.
    """
    events = read_stream(spark, source, "web_events", glob, max_files_per_trigger)
    query = _start(cart_reminders(events).writeStream.outputMode("append")
                   .foreachBatch(batch_partition_sink(f"{out}/reminders", lambda batch, _: _as_reminders(batch)))
                   .option("checkpointLocation", checkpoint).trigger(availableNow=True), spark, state_partitions)
    _await(query)
    rest = open_carts(spark, checkpoint) if close_at_end else None
    if rest is not None:
        rest.write.mode("overwrite").parquet(f"{out}/reminders/batch_id=-1")
    return read_output(spark, f"{out}/reminders", REMINDER_SCHEMA).select(
        "user_id", "cart_start", "reminder_ts", "product_ids")


def cart_reminder_stream(spark: SparkSession, base: str) -> DataFrame:
    """Reminders of all carts in the clickstream that were left alone for two hours."""
    folder = run_folder(spark, "cart_reminder_stream")
    source, glob = _table_source(base, "web_events")
    return run_cart_reminders(spark, source, f"{folder}/out", f"{folder}/checkpoint", glob=glob, close_at_end=True,
                              state_partitions=default_state_partitions(spark))
