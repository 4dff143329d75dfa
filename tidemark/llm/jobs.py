"""The text and embedding jobs, each a function of (spark, folder with the tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.embedding_dedup import near_duplicate_vectors
from tidemark.llm.filter_audit import audit_quality_filters
from tidemark.llm.language_id import fit_languages, id_fold, identify_languages
from tidemark.llm.line_dedup import remove_repeated_lines
from tidemark.llm.mixing import cycled_weights, mix_sources
from tidemark.llm.nearest import nearest_neighbours
from tidemark.llm.packing import pack_texts
from tidemark.llm.sharding import assign_shards
from tidemark.llm.simhash_dedup import near_duplicate_groups
from tidemark.llm.tables import read_text_table
from tidemark.llm.token_files import read_token_files, write_token_files
from tidemark.llm.toxicity import fit_sentences, score_toxicity
from tidemark.session import run_folder

SHARD_BYTES = 64 << 20
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
MIX_SHARE = 1.5
TOXIC_FROM = 0.3


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = pack_texts(read_text_table(spark, base, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def duplicate_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Links and groups of embeddings with equal label and a cosine of 0.93 or more."""
    return near_duplicate_vectors(read_text_table(spark, base, "embeddings"), 0.93)


def documents_without_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """All documents, without passages of three or more lines seen before."""
    return remove_repeated_lines(read_text_table(spark, base, "documents"))


def duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_text_table(spark, base, "documents"), shingle_words=4, radius=4)


def mixed_sources(spark: SparkSession, base: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    docs = read_text_table(spark, base, "documents")
    mix = mix_sources(docs, cycled_weights(docs, SOURCE_WEIGHTS), MIX_SHARE)
    return mix.select("doc_id", "size", "source_size", "target",
                      (F.col("copies") * F.col("size")).alias("taken"), "copies")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out from learning."""
    docs = read_text_table(spark, base, "documents").select("doc_id", "text", "lang")
    held_out = id_fold("doc_id", 3) == 1
    found = identify_languages(docs.select("doc_id", "text"), fit_languages(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Shard of every document, at most 64 MiB of text each."""
    return assign_shards(read_text_table(spark, base, "documents"), SHARD_BYTES)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out from learning."""
    docs = read_text_table(spark, base, "documents").select("doc_id", "text")
    held_out = id_fold("doc_id", 4) == 2
    model = fit_sentences(docs, read_text_table(spark, base, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "offending")


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all others."""
    return nearest_neighbours(read_text_table(spark, base, "embeddings"), F.col("vec_id") % 100 == 0, 10)


def token_files(spark: SparkSession, base: str) -> DataFrame:
    """Place, length and checksum of every document in the corpus's token files, as read back from them."""
    sections = write_token_files(read_text_table(spark, base, "documents"), run_folder(spark, "token_files"))
    return read_token_files(sections).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def quality_filter_orders(spark: SparkSession, base: str) -> DataFrame:
    """What five quality filters remove in each of their 120 orders, per source."""
    return audit_quality_filters(read_text_table(spark, base, "documents"), read_text_table(spark, base, "labels"))
