"""Toxicity of documents and their sentences by multiple-instance learning.

Labels say whether a document is toxic, not where.  Each sentence gets a
probability from a logistic model over its words and word beginnings; a
document is toxic unless all of its sentences are harmless (noisy-or).  The
sentence model is trained through that formula from document labels alone,
and then tells which sentences offend.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import stored
from tidemark.llm.text_bytes import byte_slices

HASH_BITS = 18
PREFIXES = (3, 4, 5, 6)
# Bytes of words: lower-case letters, digits and longer characters.
IS_WORD = np.array([97 <= b <= 122 or 48 <= b <= 57 or b >= 128 for b in range(256)])
ENDS_SENTENCE = np.isin(np.arange(256), np.frombuffer(b".!?\n", np.uint8))


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(features, word's sentence, sentence's text, sentence's end) of a slice of texts.

    ``features`` has a row per word: the hashes of its first 3 to 6 bytes and of
    the whole word (its first 8 bytes and its length); -1 where it is shorter.
    Every text has at least one sentence.
    """
    breaks = ENDS_SENTENCE[data]
    inner = offsets[1:-1]
    word = IS_WORD[data]
    before = np.concatenate([[False], word[:-1]]) if len(data) else word
    before[inner[inner < len(data)]] = False
    starts = np.nonzero(word & ~before)[0]
    after = np.concatenate([word[1:], [False]]) if len(data) else word
    after[inner[inner > 0] - 1] = False
    size = np.nonzero(word & ~after)[0] - starts + 1
    # A sentence ends after its last mark, or with its text.
    cuts = np.nonzero(breaks & ~np.concatenate([breaks[1:], [False]]))[0] + 1 if len(data) else np.zeros(0, int)
    filled = np.diff(offsets) > 0
    ends = np.union1d(cuts, offsets[1:][filled])
    text_of = np.searchsorted(offsets, ends - 1, "right") - 1
    sentence = np.searchsorted(ends, starts, "right")
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    packed = np.zeros(len(starts), np.uint64)
    for i in range(8):
        packed |= np.where(size > i, padded[starts + i], 0).astype(np.uint64) << np.uint64(8 * i)
    odd, shift = np.uint64(0x9E3779B97F4A7C15), np.uint64(64 - HASH_BITS)
    columns = [np.where(size >= n, ((packed & np.uint64((1 << 8 * n) - 1)) + np.uint64(n)) * odd >> shift,
                        np.uint64(1 << HASH_BITS)) for n in PREFIXES]
    columns.append((packed ^ (size.astype(np.uint64) << np.uint64(57))) * odd >> shift)
    features = np.stack(columns, 1).astype(np.int64) if len(starts) else np.zeros((0, len(PREFIXES) + 1), np.int64)
    features[features == 1 << HASH_BITS] = -1
    return features, sentence, text_of, ends


@dataclass
class SentenceModel:
    """Weight of each hashed feature (the last one, for missing features, is 0) and the bias."""

    weights: np.ndarray
    bias: float


def _pairs(features: np.ndarray, sentence: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Distinct (sentence, chosen feature) pairs; ``chosen`` maps hashes to positions or -1."""
    position = chosen[features]
    row, col = np.nonzero(position >= 0)
    return np.unique(np.stack([sentence[row], position[row, col]], 1), axis=0)


def fit_sentences(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id",
                  text_col: str = "text", sample_rows: int = 20_000, max_features: int = 4096,
                  least_gain: float = 4.0, steps: int = 400) -> SentenceModel:
    """Train on up to ``sample_rows`` labelled documents, the same ones in every run.

    Only features that toxic documents hold more often than others, by at least
    ``least_gain`` standard errors, are used, at most ``max_features``.  Null labels are ignored.  Without
    documents of both kinds every text scores close to the known share.
    """
    picked = (labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
                    .groupBy(F.col(id_col).alias("id")).agg(F.max(F.col(label_col).cast("int")).alias("toxic"))
                    .orderBy(F.xxhash64("id"), "id").limit(sample_rows))
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(picked), "id")  # never above sample_rows rows
    sample = stored(sample.dropDuplicates(["id"]), "toxicity_sample")
    share = sample.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    weights = np.zeros((1 << HASH_BITS) + 1, np.float32)

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy()
            seen = np.zeros((2, 1 << HASH_BITS), np.int64)
            for data, offsets, rows in byte_slices(batch.column(0)):
                features, sentence, text_of, _ = word_features(data, offsets)
                for text in np.unique(text_of):
                    words = features[text_of[sentence] == text].ravel()
                    seen[toxic[rows[text]], np.unique(words[words >= 0])] += 1
            at = np.nonzero(seen.any(0))[0]
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[0][at]), pa.array(seen[1][at])],
                                             ["feature", "clean", "toxic"])

    if not 0 < share["toxic"] < share["n"]:
        return SentenceModel(weights, -9.0 if not share["toxic"] else 0.0)
    # A feature helps if its share of toxic documents exceeds that of clean ones beyond chance.
    n_toxic, n_clean = float(share["toxic"]), float(share["n"] - share["toxic"])
    common = (F.sum("toxic") + F.sum("clean") + 1) / (n_toxic + n_clean + 2)
    gain = ((F.sum("toxic") / n_toxic - F.sum("clean") / n_clean)
            / F.sqrt(common * (1 - common) * (1 / n_toxic + 1 / n_clean)))
    useful = (sample.select("text", "toxic")
                    .mapInArrow(presence, "feature bigint, clean bigint, toxic bigint").groupBy("feature")
                    .agg(gain.alias("gain")).filter(F.col("gain") >= least_gain)
                    .orderBy(F.desc("gain"), "feature").limit(max_features)
                    .toPandas()["feature"].to_numpy(np.int64))
    chosen = np.full((1 << HASH_BITS) + 1, -1)
    chosen[useful] = np.arange(len(useful))

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, offsets, rows in byte_slices(batch.column(1)):
                features, sentence, text_of, _ = word_features(data, offsets)
                pairs = _pairs(features, sentence, chosen)
                for text, row in enumerate(rows):
                    own = np.nonzero(text_of == text)[0]
                    mine = pairs[np.isin(pairs[:, 0], own)]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(row, 1), batch.column(2).slice(row, 1), pa.array([len(own)]),
                         pa.array([mine[:, 0]], pa.list_(pa.int64())), pa.array([mine[:, 1]], pa.list_(pa.int64()))],
                        ["id", "toxic", "sentences", "sentence", "feature"])

    id_type = sample.schema["id"].dataType.simpleString()
    bag = sample.select("id", "text", "toxic").mapInArrow(
        bags, f"id {id_type}, toxic int, sentences bigint, sentence array<bigint>, feature array<bigint>").toPandas()
    bag = bag.sort_values(["id", "sentences"], kind="stable").reset_index(drop=True)
    learned, bias = _fit_noisy_or(bag, len(useful), steps)
    weights[useful] = learned
    return SentenceModel(weights, bias)


def _fit_noisy_or(bag, n_features: int, steps: int) -> tuple[np.ndarray, float]:
    """Minimise the log loss of 1 - prod(1 - p) over documents, with a small penalty, by Adam."""
    held = bag["feature"].map(len).to_numpy()
    doc = np.repeat(np.arange(len(bag)), held)
    sentence, feature = (np.concatenate(bag[c].to_numpy()).astype(np.int64) for c in ("sentence", "feature"))
    key = np.stack([doc, sentence], 1)
    sentences, word_row = np.unique(key, axis=0, return_inverse=True)
    word_row = word_row.ravel()
    owner, y = sentences[:, 0], bag["toxic"].to_numpy() > 0
    plain = bag["sentences"].to_numpy() - np.bincount(owner, minlength=len(bag))  # sentences without a feature
    x = np.zeros(n_features + 1)
    x[-1] = -5.0
    m, v = np.zeros_like(x), np.zeros_like(x)
    for t in range(1, steps + 1):
        z = x[-1] + np.bincount(word_row, x[feature], len(sentences))
        harm = np.logaddexp(0, z)
        total = np.bincount(owner, harm, len(bag)) + plain * np.logaddexp(0, x[-1])
        slope = np.where(y, -1 / np.expm1(np.clip(total, 1e-6, 50)), 1.0) / len(bag)
        dz = slope[owner] / (1 + np.exp(-z))
        grad = np.append(np.bincount(feature, dz[word_row], n_features) + 1e-5 * x[:-1],
                         dz.sum() + (slope * plain).sum() / (1 + np.exp(-x[-1])))
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad * grad
        x -= 0.1 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
    return x[:-1].astype(np.float32), float(x[-1])


def score_toxicity(docs: DataFrame, model: SentenceModel, id_col: str = "doc_id", text_col: str = "text",
                   offending: float = 0.3) -> DataFrame:
    """Toxicity of every text, with the sentences that cause it.

    Returns one row per input row: the id, ``score`` from 0 to 1, and
    ``offending``, the lower-cased sentences whose own probability is at least
    ``offending``.  Null and empty texts score 0 and have none.  Other columns
    are ignored; an empty table gives no rows.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    line = float(np.log(offending / (1 - offending)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.zeros(len(batch))
            found: list[list[str]] = [[] for _ in range(len(batch))]
            for data, offsets, rows in byte_slices(batch.column(1)):
                features, sentence, text_of, ends = word_features(data, offsets)
                used = model.weights[features]
                hit = np.nonzero(used.any(1))[0]
                z = np.full(len(ends), model.bias)
                row, col = np.nonzero(used[hit])
                pairs = np.unique(np.stack([sentence[hit][row], features[hit][row, col]], 1), axis=0)
                z += np.bincount(pairs[:, 0], model.weights[pairs[:, 1]], len(ends))
                np.add.at(total, rows[text_of], np.logaddexp(0, z))
                for s in np.nonzero(z >= line)[0]:
                    start = max(ends[s - 1] if s else 0, offsets[text_of[s]])
                    found[rows[text_of[s]]].append(data[start:ends[s]].tobytes().decode("utf-8", "replace").strip())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(-np.expm1(-total)), pa.array(found, pa.list_(pa.string()))],
                ["id", "score", "offending"])

    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {id_type}, score double, offending array<string>").withColumnRenamed("id", id_col)
