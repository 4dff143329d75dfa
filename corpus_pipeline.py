"""Documents to packed training sequences, in five stages.

Each stage takes all documents that the one before kept and is written before
the next one starts, so a failed run resumes from whole tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.jobs import MIX_SHARE, SOURCE_WEIGHTS
from tidemark.llm.language_id import fit_languages, identify_languages
from tidemark.llm.line_dedup import remove_repeated_lines
from tidemark.llm.mixing import cycled_weights, mix_sources
from tidemark.llm.packing import pack_texts
from tidemark.llm.simhash_dedup import near_duplicate_groups
from tidemark.llm.tables import read_text_table, stored, unused_name


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the table labels; the rest are rejected."""
    names = tuple(unused_name(docs, name) for name in ("lang_pred", "score", "rejected"))
    found = identify_languages(docs, fit_languages(docs), names=names)
    return found.filter(~F.col(names[2])).select(docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of three or more lines that an earlier one has."""
    cut = remove_repeated_lines(docs, removed_col=unused_name(docs, "removed_lines"))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def row_key() -> Column:
    """Tells documents apart that share an id or have none; those with an id come first."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_hash"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group.

    A repeated row is kept once.  Documents without an id stay only if no
    document with an id is in their group.
    """
    key = unused_name(docs, "row_key")
    keyed = docs.withColumn(key, row_key())
    groups = near_duplicate_groups(keyed, shingle_words=4, radius=4, id_col=key)
    first = groups.filter(F.col(key) == F.col("component_id")).select(key).distinct()
    return keyed.join(first, key).dropDuplicates([key]).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    key, copies, copy = (unused_name(docs, name) for name in ("row_key", "copies", "copy"))
    keyed = docs.withColumn(key, row_key())
    mix = mix_sources(keyed, cycled_weights(docs, SOURCE_WEIGHTS), MIX_SHARE, id_col=key)
    taken = keyed.join(mix.filter("copies > 0").select(key, F.col("copies").alias(copies)).distinct(), key)
    return taken.withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens, packed into sequences of 2048.

    Workers that other stages use as well keep fewer words.
    """
    return pack_texts(docs, cache_bytes=64 << 20)


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", cut_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("source mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the packed pieces."""
    docs = read_text_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
