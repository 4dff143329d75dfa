"""The command-line runner lists every job and runs one end to end."""

import pytest

from tidemark import cli


def test_run_writes_result(spark, sf001, scratch_dir):
    assert cli.main(["run", "lapsed_shoppers", "--base", sf001, "--out", f"{scratch_dir}/r"]) == 0
    assert spark.read.parquet(f"{scratch_dir}/r").count() > 0


def test_stream_command_runs_and_resumes(spark, sf001, scratch_dir):
    args = ["stream", "sessions", "--source", sf001, "--glob", "web_events.parquet",
            "--out", f"{scratch_dir}/s", "--checkpoint", f"{scratch_dir}/ck"]
    assert cli.main(args) == 0
    first = spark.read.parquet(f"{scratch_dir}/s/sessions").count()
    assert cli.main(args) == 0  # nothing new: the checkpoint makes the rerun a no-op
    assert spark.read.parquet(f"{scratch_dir}/s/sessions").count() == first > 0


def test_order_stream_takes_the_markets(spark, sf001, scratch_dir):
    args = ["stream", "order_ingest", "--source", sf001, "--glob", "shop_orders.parquet",
            "--out", f"{scratch_dir}/o", "--checkpoint", f"{scratch_dir}/ck"]
    with pytest.raises(SystemExit):
        cli.main(args)
    assert cli.main([*args, "--markets", f"{sf001}/markets.parquet"]) == 0
    assert spark.read.parquet(f"{scratch_dir}/o/clean").count() > 0
