"""Pack tokenised examples into fixed-size training sequences.

Vector bin packing: a sequence has three limits, its tokens, its segments
(pieces of examples) and its loss-bearing tokens.  The next piece is the one
whose size vector has the largest dot product with what the sequence still has
free, so that a scarce resource is spent on pieces that need little of it.
When nothing fits whole, an example is cut to fill the sequence.

Every input partition is packed on its own in one pass: nothing is shuffled,
and each task leaves at most one sequence partly filled.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import repeat
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

if TYPE_CHECKING:
    from tokenizers import Tokenizer


NOTHING = pa.scalar(b"", pa.large_binary())


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold; no cut leaves a piece shorter than ``min_cut`` tokens free."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048
    min_cut: int = 8


class WordEncoder:
    """Token ids of texts, encoding each distinct word once while it stays cached.

    The tokenizer must treat white space as a boundary and ignore the case of
    A-Z, as lower-casing word-end vocabularies do; ids then equal those of the
    whole text.  Once the cache holds about ``cache_bytes``, the words that came up
    least since the last time are forgotten.

    Most words are letters with at most some punctuation behind them.  If the
    tokenizer codes such letters the same whatever follows, they are cached without
    it, and new ones go straight to its model, past the costly normalising.
    """

    WORD_BYTES = 220  # of a cached word beside its own characters, ids included
    # Lower-case letters that normalising keeps, up to the end or ASCII punctuation.
    LETTERS_FIRST = r"(?s)^(?P<letters>[a-zß-öø-ÿ]+)(?P<rest>(?:[!-/:-@\[-`{-~].*)?)$"

    def __init__(self, tokenizer_file: str, cache_bytes: int = 128 << 20):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = Tokenizer(self.tokenizer.model)
        self.model.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters_apart = self._codes_letters_apart()
        self.cache_bytes = cache_bytes
        self.known: dict[bytes, int] = {}
        self.held_bytes = 0
        self.ends = np.zeros(1 << 16, np.int64)  # of word i's ids at i + 1
        self.uses = np.zeros(1 << 16, np.int32)
        self.flat = np.zeros(1 << 18, np.int32)

    def _codes_letters_apart(self) -> bool:
        """Whether the model alone codes leading letters as the tokenizer does, whatever follows them."""
        letters = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
        heads = [letters[i:i + n] for n in (1, 2, 5) for i in range(len(letters))] + ["the", "was", "there", "été"]
        rests = ["", *string.punctuation, "'s", "'text", "-on", "...", ".5a"]
        words = [(head, rests[i % len(rests)]) for i, head in enumerate(heads * 2)]
        whole = _encode_words(self.tokenizer, [head + rest for head, rest in words])
        apart = pc.binary_join_element_wise(_encode_words(self.model, [head for head, _ in words]),
                                            _encode_words(self.tokenizer, [rest for _, rest in words]), NOTHING)
        return whole.equals(apart)

    def _forget(self) -> None:
        """Keep the words used most, at most half of the cache."""
        words, n = list(self.known), len(self.known)
        sizes = np.fromiter(map(len, words), np.int64, n) + self.WORD_BYTES
        by_use = np.argsort(-self.uses[:n], kind="stable")
        kept = np.sort(by_use[(np.cumsum(sizes[by_use]) <= self.cache_bytes // 2) & (self.uses[by_use] > 1)])
        lengths = np.diff(self.ends[:n + 1])[kept]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        self.flat[:total] = self.flat[np.arange(total) + np.repeat(self.ends[kept] - (ends - lengths), lengths)]
        self.ends[1:len(kept) + 1] = ends
        self.uses[:] = 0
        self.known = {words[i]: place for place, i in enumerate(kept.tolist())}
        self.held_bytes = int(sizes[kept].sum())

    def _learn(self, new: list[bytes], tokenizer: Tokenizer) -> None:
        ends, ids = _ids_of(_encode_words(tokenizer, [word.decode() for word in new]))
        first = len(self.known)
        start, last = int(self.ends[first]), first + len(new)
        while last >= len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
            self.uses = np.concatenate([self.uses, np.zeros_like(self.uses)])
        while start + len(ids) > len(self.flat):
            self.flat = np.concatenate([self.flat, np.zeros_like(self.flat)])
        self.known.update(zip(new, range(first, last)))
        self.held_bytes += sum(map(len, new)) + self.WORD_BYTES * len(new)
        self.ends[first + 1:last + 1] = start + ends[1:]
        self.flat[start:start + len(ids)] = ids

    def _look_up(self, words: pa.Array, counts: np.ndarray, tokenizer: Tokenizer) -> pa.Array:
        """The ids of each word, as bytes; ``tokenizer`` codes those not known yet."""
        coded = words.dictionary_encode()
        names = coded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        at = np.fromiter(map(self.known.get, names, repeat(-1)), np.int64, len(names))
        unknown = np.nonzero(at < 0)[0]
        if len(unknown):
            at[unknown] = len(self.known) + np.arange(len(unknown))
            self._learn(names[unknown].tolist(), tokenizer)
        self.uses[at] += np.bincount(coded.indices.to_numpy(), counts, len(at)).astype(np.int32)
        lengths = self.ends[at + 1] - self.ends[at]
        ends = np.cumsum(lengths)
        ids = self.flat[np.arange(ends[-1] if len(ends) else 0)
                        + np.repeat(self.ends[at] - (ends - lengths), lengths)]
        return _as_bytes(lengths, ids).take(coded.indices)

    def encode(self, texts: list[str | None] | pa.Array) -> list[np.ndarray]:
        """One int32 array of ids per text; a null text has none."""
        if self.held_bytes > self.cache_bytes:
            self._forget()
        texts = pc.fill_null(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()), "")
        # Special tokens are case-sensitive, so a text that may hold one keeps its case.
        split = pc.ascii_split_whitespace(
            pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts)))
        coded = split.flatten().dictionary_encode()
        words, places = coded.dictionary, coded.indices
        counts = np.bincount(places.to_numpy(), minlength=len(words))
        if self.letters_apart:
            parts = pc.extract_regex(words, self.LETTERS_FIRST)
            apart = parts.is_valid()
            letters = self._look_up(pc.if_else(apart, pc.struct_field(parts, "letters"), ""), counts, self.model)
            rest = self._look_up(pc.if_else(apart, pc.struct_field(parts, "rest"), words), counts, self.tokenizer)
            ids_of_words = pc.binary_join_element_wise(letters, rest, NOTHING)
        else:
            ids_of_words = self._look_up(words, counts, self.tokenizer)
        ends, ids = _ids_of(ids_of_words.take(places))
        return np.split(ids, ends[split.offsets.to_numpy()[1:-1]])


def _as_bytes(lengths: np.ndarray, ids: np.ndarray) -> pa.Array:
    """Ids of consecutive words as one binary value per word."""
    cuts = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64) * 4
    return pa.Array.from_buffers(pa.large_binary(), len(lengths),
                                 [None, pa.py_buffer(cuts), pa.py_buffer(ids.astype(np.int32))])


def _ids_of(coded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each word's ids end, after a first 0, and the ids of all words."""
    _, cuts, data = coded.buffers()
    ends = np.frombuffer(cuts, np.int64, len(coded) + 1) // 4
    return ends, np.frombuffer(data or b"", np.int32, int(ends[-1]))


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> pa.Array:
    coded = tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
    return _as_bytes(np.bincount(np.array(coded.word_ids, np.int64), minlength=len(words)), np.array(coded.ids))


def text_slices(batch: pa.RecordBatch, rows: int = 64, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of whole groups of ``rows`` rows, of about ``size`` bytes at most unless one group has more."""
    at = 0
    while at < len(batch):
        n = rows
        while at + n < len(batch) and batch.slice(at, n + rows).nbytes <= size:
            n += rows
        yield batch.slice(at, n)
        at += n


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_file: str, cache_bytes: int = 128 << 20) -> WordEncoder:
    """One encoder per Python worker: the words that a task learned help the next one."""
    return WordEncoder(tokenizer_file, cache_bytes)


class Packer:
    """Places examples into sequences; the open sequence carries over between calls."""

    def __init__(self, limits: Limits):
        self.limits = limits
        self.sequence = 0
        self._open()

    def _open(self) -> None:
        self.free = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens])

    def _close(self) -> None:
        self.sequence += 1
        self._open()

    def place(self, tokens: np.ndarray, loss: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """Pieces (example, start, length, sequence, offset) that hold all given examples.

        ``tokens`` and ``loss`` are the examples' sizes; loss-bearing tokens
        are an example's last ones.
        """
        limits, pieces = self.limits, []
        size = np.array([limits.tokens, limits.segments, limits.loss_tokens])
        left, bear, done = tokens.copy(), loss.copy(), np.zeros_like(tokens)
        todo = int((left > 0).sum())
        while todo:
            free_tokens, free_segments, free_loss = self.free
            if free_tokens == 0 or free_segments == 0:
                self._close()
                continue
            weight = self.free / size / size
            value = left * weight[0] + weight[1] + bear * weight[2]
            fits = (left > 0) & (left <= free_tokens) & (bear <= free_loss)
            if fits.any():
                i = int(np.argmax(np.where(fits, value, -1.0)))
                length = int(left[i])
            else:
                room = np.minimum(np.minimum(left, free_tokens), left - bear + free_loss)
                i = int(np.argmax(np.where(left > 0, room, -1)))
                length = int(room[i])
                if length < limits.min_cut and free_tokens < limits.tokens:
                    self._close()
                    continue
            used = max(0, length - int(left[i] - bear[i]))
            pieces.append((i, int(done[i]), length, self.sequence, int(limits.tokens - free_tokens)))
            self.free = self.free - np.array([length, 1, used])
            left[i] -= length
            bear[i] -= used
            done[i] += length
            todo -= left[i] == 0
        return pieces


def pack_texts(docs: DataFrame, tokenizer_file: str | None = None, limits: Limits = Limits(),
               end_id: int = 1, id_col: str = "doc_id", text_col: str = "text",
               prompt_col: str | None = None, window_tokens: int = 1 << 20,
               cache_bytes: int = 128 << 20) -> DataFrame:
    """Tokenise every row and pack it into sequences within ``limits``.

    An example is the ids of its prompt (if ``prompt_col`` is given; these bear
    no loss), those of its text, and ``end_id``.  Null prompts and texts count
    as empty, so such a row still has its end id.  Repeated rows are packed
    each time.  Returns one row per piece: the id column, ``start`` and
    ``length`` in the example, ``ids`` (little-endian 32-bit), ``doc_tokens``
    and ``loss_tokens`` of the piece, ``sequence_id`` and ``offset`` there.  The pieces of
    a sequence leave no gap; what follows the last one is padding.  Other
    columns are ignored; an empty table gives no rows.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names, which every executor must have.
    Examples are packed in windows of about ``window_tokens``, which bounds a
    task's memory.  Each Python worker keeps about ``cache_bytes`` of known
    words, also for later tasks.
    """
    source = docs.select(F.col(id_col).alias("id"),
                         (F.col(prompt_col) if prompt_col else F.lit(None)).cast("string").alias("prompt"),
                         F.col(text_col).alias("text"))
    columns = ["id", "start", "length", "ids", "doc_tokens", "loss_tokens", "local_sequence", "offset"]
    id_type = source.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        encoder, packer = worker_encoder(file, cache_bytes), Packer(limits)
        keys: list[pa.Array] = []
        coded: list[np.ndarray] = []
        loss: list[int] = []

        def flush() -> pa.RecordBatch:
            tokens = np.array([len(x) for x in coded])
            pieces = packer.place(tokens, np.array(loss))
            at, start, length, sequence, offset = np.array(pieces, np.int64).reshape(-1, 5).T
            ids = [coded[i][s:s + n].tobytes() for i, s, n in zip(at, start, length)]
            prompt = tokens - np.array(loss)
            bearing = np.maximum(0, start + length - np.maximum(start, prompt[at]))
            found = pa.RecordBatch.from_arrays(
                [pa.concat_arrays(keys).take(pa.array(at)), pa.array(start), pa.array(length),
                 pa.array(ids, pa.binary()), pa.array(tokens[at]), pa.array(bearing),
                 pa.array(sequence), pa.array(offset)], columns)
            keys.clear(), coded.clear(), loss.clear()
            return found

        held = 0
        end = np.array([end_id], np.int32)
        for part in (p for batch in batches for p in text_slices(batch, rows=64)):
            prompts, texts = encoder.encode(part.column(1)), encoder.encode(part.column(2))
            for i in range(0, len(part), 64):
                keys.append(part.column(0).slice(i, 64))
                coded += [np.concatenate([p, t, end]) for p, t in zip(prompts[i:i + 64], texts[i:i + 64])]
                loss += [len(t) + 1 for t in texts[i:i + 64]]
                held += sum(map(len, coded[-len(keys[-1]):]))
                if held >= window_tokens:
                    yield flush()
                    held = 0
        if coded:
            yield flush()

    packed = source.mapInArrow(run, f"id {id_type}, start bigint, length bigint, ids binary, "
                                    "doc_tokens bigint, loss_tokens bigint, local_sequence bigint, "
                                    "offset bigint")
    # Sequences are numbered within their task; 40 bits leave room for a task's own.
    task = F.spark_partition_id().cast("long")
    return packed.select(F.col("id").alias(id_col), "start", "length", "ids", "doc_tokens",
                         "loss_tokens",
                         (F.shiftleft(task, 40) + F.col("local_sequence")).alias("sequence_id"),
                         "offset")
