"""SimHash fingerprints of documents and near-duplicate groups by covering hashing.

Two documents link when their 64-bit fingerprints differ in few bits.  Each of
2^(r+1) - 1 tables keeps the fingerprint bits of one structured mask; the masks
are the non-zero linear forms over r + 1 binary dimensions, applied to the
number given to each bit position.  Any r positions leave some non-zero form
zero on all of them, so two fingerprints at distance r or less agree under at
least one mask: no pair within the radius can be missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.links import block_pairs, spanning_links
from tidemark.llm.tables import stored
from tidemark.operators.graph import connected_components

FINGERPRINT_BITS = 64
# For each byte value, its eight bits.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which at least one avoids any given ``radius`` bit positions."""
    forms = 2 ** (radius + 1)
    return [sum(1 << bit for bit in range(FINGERPRINT_BITS)
                if ((bit % (forms - 1) + 1) & form).bit_count() % 2)
            for form in range(1, forms)]


def text_fingerprint(text: str | None, shingle_words: int, chunk: int = 1 << 16) -> int:
    """SimHash of a text's word shingles: a bit is set if over half of their hashes have it.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text of fewer words has one shingle, its whole word sequence; a text
    without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - k + 1], ends[k - 1:]
    ones = np.zeros(FINGERPRINT_BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, len(starts), chunk):
        spans = zip(starts[i:i + chunk].tolist(), ends[i:i + chunk].tolist())
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans], dtype="<u8")
        for byte, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            ones[8 * byte:8 * byte + 8] += np.bincount(values, minlength=256) @ BYTE_BITS
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, fingerprint long) for every row of ``docs``; null texts count as empty."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [text_fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())],
                                             ["id", "fingerprint"])

    id_type = source.schema["id"].dataType.simpleString()
    return (source.mapInArrow(run, f"id {id_type}, fingerprint bigint")
                  .withColumnRenamed("id", id_col))


def fingerprint_links(prints: DataFrame, radius: int = 4, block_rows: int = 4096) -> DataFrame:
    """Links (a, b) that connect all fingerprints of ``prints`` within ``radius`` bits.

    ``prints`` holds distinct values in column ``fingerprint``.  A table's
    bucket of two is compared directly; larger buckets are compared block by
    block and give only a spanning forest.
    """
    masks = F.array(*[F.lit(m if m < 1 << 63 else m - (1 << 64)) for m in covering_masks(radius)])
    keyed = prints.select("fingerprint", F.posexplode(masks).alias("table", "mask")).select(
        "table", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bucket"), "fingerprint")
    buckets = (keyed.groupBy("table", "bucket")
                    .agg(F.count(F.lit(1)).alias("members"), F.min("fingerprint").alias("a"),
                         F.max("fingerprint").alias("b"))
                    .filter("members > 1"))
    buckets = stored(buckets, "simhash_buckets")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius
    pairs = buckets.filter((F.col("members") == 2) & near).select("a", "b")

    crowded = keyed.join(buckets.filter("members > 2").select("table", "bucket", "members"),
                         ["table", "bucket"])
    blocks = (block_pairs(crowded, "members", F.col("fingerprint"), block_rows)
              .groupBy("table", "bucket", "block_a", "block_b")
              .agg(F.collect_list("fingerprint").alias("prints")).select("prints"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.column(0):
                x = row.values.to_numpy()
                at, low = spanning_links(
                    len(x), lambda i, j: np.bitwise_count(x[i:j, None] ^ x[None, :]) <= radius)
                if len(at):
                    yield pa.RecordBatch.from_arrays([pa.array(x[at]), pa.array(x[low])], ["a", "b"])

    return pairs.union(blocks.mapInArrow(run, "a bigint, b bigint")).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, radius: int = 4,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: the id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id of the group.  Empty and null texts have
    fingerprint zero and form one group.  A row without an id takes part, but
    never names a group unless all of the group's ids are null.  Repeated rows
    share their group.  Other columns of ``docs`` are ignored.
    """
    prints = stored(fingerprints(docs, shingle_words, id_col, text_col), "simhash_fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min(id_col).alias("_first"))
    labels = connected_components(fingerprint_links(distinct.select("fingerprint"), radius), "a", "b")
    classes = (distinct.join(labels.withColumnRenamed("vertex", "fingerprint"), "fingerprint", "left")
                       .withColumn("component", F.coalesce("component", "fingerprint")))
    firsts = classes.groupBy("component").agg(F.min("_first").alias("component_id"))
    named = classes.select("fingerprint", "component").join(firsts, "component")
    return prints.join(named, "fingerprint").select(
        id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
