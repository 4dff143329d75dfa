"""Language identification by nearest centroid.

A text becomes a normalised TF-IDF vector of hashed letter n-grams.  Each
language has several centroids, found by spherical k-means among labelled
texts, and a text gets the language of the centroid with the highest cosine.
A text clearly farther from it than that language's own texts are is rejected as
none of the known languages.  Short and repetitive texts have few n-grams and
lie far from any centroid, so they are compared with texts of as few.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.text_bytes import byte_slices

DIMS_BITS = 12
DIMS = 1 << DIMS_BITS
GRAMS = (2, 3, 4)
UNDETERMINED = "und"
# Texts are classed by the power of two below their number of n-grams.
CLASSES = DIMS_BITS + 1
# Characters of the pieces that show how far short texts of a language lie.
PIECES = tuple(1 << bits for bits in range(3, 12))
# Lower-case ASCII letters and all bytes of longer characters stay, the rest become spaces.
LETTERS = np.array([b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)


def ngram_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, counts): hashed n-gram counts of the texts, a few rows at a time, each row once."""
    held_rows, held = None, None
    for data, offsets, rows in byte_slices(texts):
        b = LETTERS[data].astype(np.uint32)
        owner = np.repeat(np.arange(len(rows), dtype=np.int64) * DIMS, np.diff(offsets))
        cells = []
        for n in GRAMS:
            if len(b) < n:
                continue
            m = len(b) - n + 1
            gram = b[:m].copy()
            for i in range(1, n):
                gram = (gram << np.uint32(8)) | b[i:m + i]
            # Grams inside one text that hold a letter at either end of their first pair.
            good = (owner[:m] == owner[n - 1:]) & ((gram >> np.uint32(8 * (n - 2))) != 0x2020)
            code = (gram[good] + np.uint32(n)) * np.uint32(2654435761) >> np.uint32(32 - DIMS_BITS)
            cells.append(owner[:m][good] + code)
        counts = np.bincount(np.concatenate(cells) if cells else np.zeros(0, np.int64),
                             minlength=len(rows) * DIMS).reshape(len(rows), DIMS).astype(np.float32)
        if held is not None and len(rows) == 1 and rows[0] == held_rows[-1]:
            held += counts
            continue
        if held is not None:
            yield held_rows, held
            held = None
        if len(rows) == 1:
            held_rows, held = rows, counts
        else:
            yield rows, counts
    if held is not None:
        yield held_rows, held


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Unit TF-IDF vectors."""
    return _unit(counts * idf)


def variety(x: np.ndarray) -> np.ndarray:
    """Class of unit vectors by how many n-grams, evenly used, would have their sum."""
    return np.log2(np.maximum(x.sum(1) ** 2, 1)).astype(int).clip(0, CLASSES - 1)


def spherical_means(x: np.ndarray, centroids: int) -> np.ndarray:
    """Unit centroids of unit vectors, by ten rounds of k-means."""
    centre = x[np.linspace(0, len(x) - 1, min(centroids, len(x))).astype(int)]
    for _ in range(10):
        own = (x @ centre.T).argmax(1)
        centre = _unit(np.array([x[own == k].sum(0) if (own == k).any() else centre[k]
                                 for k in range(len(centre))]))
    return centre


def least_cosines(texts: list[str], x: np.ndarray, idf: np.ndarray, centroids: int, tail: float,
                  enough: int = 20) -> np.ndarray:
    """The ``tail`` quantile of one language's cosines, for each class of ``variety``.

    Each half of the texts, whole and as pieces of several lengths, is compared
    with centroids of the other half.  Classes with fewer than ``enough``
    values follow their neighbours.  A single text shows no distances: all 0.
    """
    kinds, cosines = [np.zeros(0, int)], [np.zeros(0)]
    for half in (0, 1) if len(texts) > 1 else ():
        centre = spherical_means(x[half::2], centroids)
        parts = [x[1 - half::2]]
        for size in PIECES:
            starts = [(t, max(0, len(t) - size) // 2) for t in texts[1 - half::2]]
            parts += [weighted(c, idf) for _, c in ngram_counts(pa.array([t[at:at + size] for t, at in starts]))]
        for part in parts:
            part = part[part.any(1)]
            kinds.append(variety(part))
            cosines.append((part @ centre.T).max(1))
    kind, cosine = np.concatenate(kinds), np.concatenate(cosines)
    if not len(kind):
        return np.zeros(CLASSES)
    held = np.bincount(kind, minlength=CLASSES)
    known = np.nonzero(held >= min(enough, held.max()))[0]
    return np.interp(np.arange(CLASSES), known, [np.quantile(cosine[kind == k], tail) for k in known])


@dataclass
class LanguageModel:
    """Inverse document frequencies, and one row per centroid.

    ``least_cosine`` has a column for each class of ``variety``.
    """

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    least_cosine: np.ndarray


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", centroids: int = 4, sample_rows: int = 500,
                  tail: float = 0.01, margin: float = 0.8) -> LanguageModel:
    """Learn from rows with a text and a language.

    Document frequencies count all rows.  Centroids come from up to
    ``sample_rows`` texts of each language, the same ones in every run.  All but
    the share ``tail`` of a language's texts with about as many n-grams have some
    cosine or more; that cosine times ``margin`` is the least that a text needs
    not to be rejected.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                           F.col(lang_col).cast("string").alias("lang")).filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(DIMS, np.int64), 0
        for batch in batches:
            n += len(batch)
            for _, counts in ngram_counts(batch.column(0)):
                seen += (counts > 0).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(seen, n)), pa.array(np.arange(DIMS + 1))],
                                         ["seen", "dim"])

    counted = (rows.select("text").mapInArrow(frequencies, "seen bigint, dim bigint")
                   .groupBy("dim").agg(F.sum("seen").alias("seen")).orderBy("dim").toPandas()["seen"].to_numpy())
    counted = counted if len(counted) else np.zeros(DIMS + 1)
    idf = (np.log((1 + counted[-1]) / (1 + counted[:-1])) + 1).astype(np.float32)

    # Where texts are read, all but about four times the sample are left out, however common
    # a language is.  There is one size per language, as there are few centroids per language.
    sizes = F.broadcast(rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")))
    draw = F.when(F.col("id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("id"))
    chance = (F.pmod(draw, F.lit(1 << 30)) * F.col("n")) < F.lit(4 * sample_rows * (1 << 30))
    order = Window.partitionBy("lang").orderBy(draw, "id", F.xxhash64("text"))
    sample = (rows.join(sizes, "lang").filter(chance).withColumn("place", F.row_number().over(order))
                  .filter(F.col("place") <= sample_rows).select("id", "text", "lang"))

    def cluster(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["id", "text"])
        x = np.concatenate([weighted(c, idf) for _, c in ngram_counts(pa.array(group["text"]))])
        centre = spherical_means(x, centroids)
        least = margin * least_cosines(group["text"].tolist(), x, idf, centroids, tail)
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": list(centre),
                             "least": [least] * len(centre)})

    found = sample.groupBy("lang").applyInPandas(
        cluster, "lang string, centroid array<float>, least array<double>").toPandas().sort_values(
        "lang", kind="stable")
    return LanguageModel(idf, found["lang"].tolist(),
                         np.array(found["centroid"].tolist(), np.float32).reshape(-1, DIMS),
                         np.array(found["least"].tolist(), float).reshape(-1, CLASSES))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                       names: tuple[str, str, str] = ("lang_pred", "score", "rejected")) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``rejected``, or under other ``names``.

    ``score`` is the cosine with the nearest centroid, from 0 to 1.  A text
    that is null or has no letter is ``und`` with score 0 and rejected, as is
    every text if nothing was learned.  Equal cosines go to the language that
    sorts first.  Columns of these names are replaced, all others stay.
    """
    kept = docs.drop(*names)
    columns, position = kept.columns, kept.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = np.zeros(len(batch), np.int64)
            score, least = np.zeros(len(batch)), np.zeros(len(batch))
            if model.languages:
                for rows, counts in ngram_counts(batch.column(position)):
                    x = weighted(counts, model.idf)
                    near = x @ model.centroids.T
                    best[rows], score[rows] = near.argmax(1), near.max(1).clip(0, 1)
                    least[rows] = model.least_cosine[best[rows], variety(x)]
            label = pa.array([*model.languages, UNDETERMINED]).take(
                pa.array(best if model.languages else best * 0))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, label, pa.array(score), pa.array(score < least)],
                [*columns, *names])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    scored = kept.mapInArrow(run, f"{types}, `{names[0]}` string, `{names[1]}` double, `{names[2]}` boolean")
    readable = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(model.languages))
    return scored.withColumns({
        name: F.when(readable, F.col(name)).otherwise(otherwise)
        for name, otherwise in zip(names, (UNDETERMINED, 0.0, True))})


def id_fold(id_col: str, folds: int) -> Column:
    """Stable fold of a row: CRC-32 of its id as text, modulo ``folds``; -1 without an id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(-1))
