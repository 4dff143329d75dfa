"""Assign documents to shards of bounded size by extendible hashing.

A directory maps the leading bits of a document's hash to a shard.  Only a
shard above the byte limit is split, on its next bit, so shards differ in
depth and most documents keep their shard when the corpus grows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import stored

HASH_BITS = 64


def assign_shards(docs: DataFrame, max_bytes: int, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Shard of every document, none above ``max_bytes`` of UTF-8 text.

    Returns one row per input row: the id, ``n_bytes``, ``shard`` (the leading
    hash bits that all its documents share, as 0 and 1; empty if one shard
    holds everything), ``depth`` (their number) and ``shard_bytes``.  Null
    texts have no bytes.  What hashing cannot part stays together, even above
    the limit: a single larger document, or repeats of one row.

    Bits are not tried one by one: sizes are summed once for prefixes somewhat
    longer than an even split needs, and rolled up from there.  Only prefixes
    that are still too large are looked at again, with more bits.
    """
    text = F.col(text_col)
    rows = stored(docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("hash"),
                              F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes")),
                  "shard_rows")
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    bits = min(HASH_BITS, 4 + math.ceil(math.log2(max(1.0, total / max_bytes))))
    known, parts = 0, []
    while True:
        prefix = F.shiftrightunsigned("hash", HASH_BITS - bits)
        fine = (rows.groupBy(prefix.alias("prefix"))
                    .agg(F.sum("n_bytes").alias("n_bytes"),
                         (F.min("hash") != F.max("hash")).alias("divisible")))
        # Every prefix of a fine one, from the depth already settled on.
        nodes = (fine.select("*", F.explode(F.sequence(F.lit(known), F.lit(bits))).alias("depth"))
                     .withColumn("node", F.expr(f"shiftrightunsigned(prefix, {bits} - depth)"))
                     .withColumn("node", F.when(F.col("depth") == 0, F.lit(0)).otherwise(F.col("node"))))
        sums = nodes.groupBy("depth", "node").agg(F.sum("n_bytes").alias("shard_bytes"))
        owners = (nodes.select("prefix", "divisible", "depth", "node").join(sums, ["depth", "node"])
                       .filter((F.col("shard_bytes") <= max_bytes) | (F.col("depth") == bits))
                       .groupBy("prefix")
                       .agg(F.min(F.struct("depth", "node", "shard_bytes")).alias("shard"),
                            F.first("divisible").alias("divisible")))
        again = (F.col("shard.shard_bytes") > max_bytes) & F.col("divisible") & F.lit(bits < HASH_BITS)
        owners = stored(owners.select("prefix", "shard", again.alias("again")), "shard_directory")
        placed = rows.withColumn("prefix", prefix).join(owners, "prefix")
        bit_string = F.when(F.col("shard.depth") == 0, F.lit("")).otherwise(
            F.expr("lpad(bin(shard.node), shard.depth, '0')"))
        parts.append(placed.filter(~F.col("again")).select(
            F.col("id").alias(id_col), "n_bytes", bit_string.alias("shard"),
            F.col("shard.depth").alias("depth"), F.col("shard.shard_bytes").alias("shard_bytes")))
        if not owners.filter("again").limit(1).count():
            break
        rows = stored(placed.filter("again").select("id", "hash", "n_bytes"), "shard_rows")
        known, bits = bits, min(HASH_BITS, bits + 8)
    result = parts[0]
    for part in parts[1:]:
        result = result.union(part)
    return result


def write_shards(docs: DataFrame, shards: DataFrame, path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Write every row of ``docs`` once below ``path``, with one folder per shard of ``shards``.

    A row's shard is the one that its hash begins with, so rows without an id
    and different texts under one id find theirs.
    """
    names = shards.select("shard").distinct()
    depths = [row[0] for row in names.select(F.length("shard")).distinct().collect()]
    bits = F.lpad(F.bin(F.xxhash64(id_col, text_col)), HASH_BITS, "0")
    begins = F.explode(F.array(*[F.substring(bits, 1, depth) for depth in depths])) if depths else F.lit("")
    assigned = docs.withColumn("shard", begins).join(F.broadcast(names), "shard")
    assigned.repartition("shard").write.partitionBy("shard").parquet(path)
