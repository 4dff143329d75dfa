"""Remove repeated passages: runs of consecutive lines seen before in the corpus.

Every window of three consecutive lines is hashed.  Where a window occurs more
than once in all documents, its first occurrence stays and the lines under the
later ones go; overlapping windows merge, so longer passages go as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import unused_name


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3, id_col: str = "doc_id",
                          text_col: str = "text", removed_col: str = "removed_lines") -> DataFrame:
    """``docs`` with later occurrences of repeated windows cut out of their texts.

    Lines are compared without surrounding white space, and blank lines do not
    count; those inside a removed passage go with it.  The first occurrence is
    the one with the smallest id, then position.  ``removed_col`` says how
    many lines a text lost; a text of which nothing is left is empty, not
    null.  Null texts and texts of fewer than ``window_lines`` lines stay as
    they are.  Rows that agree in id and text are one document: repeats of a
    row are treated alike.  A null id comes before all others.
    """
    key, cut, gone = (unused_name(docs, name) for name in ("text_key", "cut_lines", "gone_lines"))
    keyed = docs.withColumn(key, F.xxhash64(F.col(text_col)))
    lines = keyed.select(F.col(id_col).alias("id"), F.col(key).alias("key"),
                         F.transform(F.split(text_col, "\n"), lambda line, i: F.struct(
                             i.alias("at"), F.btrim(line, F.lit(" \t\r\f\x0b")).alias("line"))).alias("lines"))
    hashed = lines.select("id", "key", F.transform(
        F.filter("lines", lambda x: x["line"] != ""),
        lambda x: F.struct(x["at"].alias("at"), F.xxhash64(x["line"]).alias("hash"))).alias("lines"))
    parts = [F.slice("lines", i + 1, F.greatest(F.size("lines"), F.lit(1))).alias(f"l{i}")
             for i in range(window_lines)]
    ends = [F.col(f"w.l{i}.hash") for i in range(window_lines)]
    last = F.col(f"w.l{window_lines - 1}.at")
    # Two hashes of different kinds, as 64 bits alone may collide in a large corpus.
    windows = (hashed.filter(F.size("lines") >= window_lines)
                     .select("id", "key", F.explode(F.arrays_zip(*parts)).alias("w"))
                     .filter(last.isNotNull())
                     .select("id", "key", F.col("w.l0.at").alias("start"), last.alias("end"),
                             F.xxhash64(*ends).alias("h1"), F.hash(*ends).alias("h2")))
    place = F.struct("id", "key", "start")
    repeated = (windows.groupBy("h1", "h2")
                       .agg(F.count(F.lit(1)).alias("_n"), F.min(place).alias("first"))
                       .filter("_n > 1").drop("_n"))
    covered = (windows.join(repeated, ["h1", "h2"]).filter(place > F.col("first"))
                      .select("id", "key", F.explode(F.sequence("start", "end")).alias("at"))
                      .groupBy(F.col("id").alias("_covered_id"), F.col("key").alias("_covered_key"))
                      .agg(F.collect_set("at").alias("_covered")))

    joined = keyed.join(covered, keyed[id_col].eqNullSafe(covered["_covered_id"])
                        & (keyed[key] == covered["_covered_key"]), "left")
    split = F.split(keyed[text_col], "\n")
    hit = joined.select(*[keyed[c] for c in docs.columns if c.lower() != removed_col.lower()],
                        F.when(covered["_covered"].isNotNull(), split).alias(cut),
                        covered["_covered"].alias(gone))
    kept = F.array_except(F.sequence(F.lit(0), F.size(cut) - 1), F.col(gone))
    text = F.when(F.col(cut).isNull(), F.col(text_col)).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(cut, i)), "\n"))
    return hit.select(*[text.alias(c) if c.lower() == text_col.lower() else F.col(c)
                        for c in docs.columns if c.lower() != removed_col.lower()],
                      F.coalesce(F.array_size(gone), F.lit(0)).alias(removed_col))
