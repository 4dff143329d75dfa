"""Readers for the text tables and places for intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import checkpoint_root, run_folder
from tidemark.sources.tables import table_path


def read_text_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` below ``base`` with the schema stored in its files."""
    checkpoint_root(spark)
    return spark.read.parquet(table_path(base, name))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts the lineage after costly steps: every later use, also one that
    repeats work of a lost executor, reads the files instead.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
