"""Command-line runner for the jobs, for use with ``spark-submit``.

    spark-submit tidemark/cli.py list
    spark-submit tidemark/cli.py run revenue_by_region_year --base s3://raw --out s3://reports/rbry
    spark-submit tidemark/cli.py stream hourly_event_counts --source s3://landing/web_events \\
        --out s3://streams/hourly --checkpoint s3://checkpoints/hourly

``run`` executes a batch job over the raw tables in ``--base`` and writes
its result as Parquet to ``--out``.  ``stream`` runs a streaming job over a
landing folder until everything available is processed; run it again (or
on a schedule) to continue from the checkpoint.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every batch job by name: public functions taking (spark, base) in the job modules."""
    from tidemark.plans import (attribution, baskets, clickstream, graphs, ingest, models, nightly, reach, revenue,
                                sales, shopper_base, stock)
    from tidemark.streaming import jobs as streams
    from tidemark.streaming import reminders

    found: dict[str, Callable[..., DataFrame]] = {}
    for module in (sales, clickstream, stock, ingest, graphs, models, revenue, reach, attribution, baskets, nightly,
                   shopper_base, streams, reminders):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and list(sig.parameters)[:2] == ["spark", "base"]
                    and sig.return_annotation in ("DataFrame", DataFrame)):
                found[name] = fn
    found["current_shoppers"] = ingest.current_shoppers_table
    return dict(sorted(found.items()))


def stream_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Streaming jobs that take explicit source, output and checkpoint locations."""
    from tidemark.streaming import jobs as streams
    from tidemark.streaming import reminders

    return {
        "hourly_event_counts": streams.run_hourly_event_counts,
        "event_ingest": streams.run_event_ingest,
        "order_ingest": streams.run_order_ingest,
        "purchase_revenue": streams.run_purchase_revenue,
        "cart_to_purchase": streams.run_cart_to_purchase,
        "sessions": streams.run_session_stream,
        "cart_reminders": reminders.run_cart_reminders,
    }


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run the chosen job."""
    parser = argparse.ArgumentParser(prog="tidemark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run a batch job and write its result")
    run.add_argument("job")
    run.add_argument("--base", required=True, help="folder holding the raw tables")
    run.add_argument("--out", required=True, help="where to write the result (Parquet)")
    stream = sub.add_parser("stream", help="run a streaming job over everything available")
    stream.add_argument("job", choices=sorted(stream_jobs()))
    stream.add_argument("--source", required=True, help="landing folder of the input files")
    stream.add_argument("--out", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--glob", default=None,
                        help="file-name pattern, when the folder holds other tables too")
    stream.add_argument("--markets", default=None,
                        help="market reference table (Parquet), needed by order_ingest only")
    args = parser.parse_args(argv)
    if args.command == "stream" and (args.job == "order_ingest") != bool(args.markets):
        parser.error("--markets goes with order_ingest, and with no other job")

    if args.command == "list":
        for name in batch_jobs():
            print(name)
        for name in stream_jobs():
            print(f"stream {name}")
        return 0

    spark = SparkSession.builder.appName(f"tidemark-{args.job}").getOrCreate()
    if args.command == "run":
        result = batch_jobs()[args.job](spark, args.base)
        result.write.mode("errorifexists").parquet(args.out)
    else:
        tables = {"markets": spark.read.parquet(args.markets)} if args.markets else {}
        stream_jobs()[args.job](spark, args.source, out=args.out, checkpoint=args.checkpoint, glob=args.glob,
                                **tables)
    return 0


if __name__ == "__main__":
    sys.exit(main())
