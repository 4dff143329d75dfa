"""Token ids of a corpus in bit-packed binary files.

Every id takes the fewest bits that hold the vocabulary.  A file is

* blocks of 65,536 ids (the last may hold fewer), each starting on a byte;
* the byte offset of every block, as unsigned 64-bit integers;
* the documents' index, an Arrow stream with columns ``id`` and ``n_tokens``;
* a footer of fixed size with the bits per id and the lengths of these parts.

Eight ids fill a whole number of bytes, so numpy unpacks a block in a few
strided steps, and any range of ids is read by seeking to its first block.
All numbers are little-endian, and bits are filled from the lowest up.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.packing import text_slices, worker_encoder
from tidemark.llm.tables import stored

BLOCK_IDS = 1 << 16
FOOTER = struct.Struct("<8sIIQQQ")  # magic, bits, ids per block, ids, blocks, bytes of the index
MAGIC = b"TIDEIDS1"


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` at ``bits`` (up to 32) bits each, filled up with zeros to a multiple of eight ids."""
    lanes = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    lanes.reshape(-1)[:len(ids)] = ids
    packed = np.zeros((len(lanes), bits), np.uint8)
    for lane in range(8):
        byte, shift = divmod(lane * bits, 8)
        value = lanes[:, lane] << np.uint64(shift)
        for i in range(-(-(shift + bits) // 8)):
            packed[:, byte + i] |= (value >> np.uint64(8 * i)).astype(np.uint8)
    return packed.tobytes()


def unpack_bits(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of packed ``data``."""
    packed = np.frombuffer(data, np.uint8).reshape(-1, bits)
    ids = np.empty((len(packed), 8), np.uint32)
    for lane in range(8):
        byte, shift = divmod(lane * bits, 8)
        value = np.zeros(len(packed), np.uint64)
        for i in range(-(-(shift + bits) // 8)):
            value |= packed[:, byte + i].astype(np.uint64) << np.uint64(8 * i)
        ids[:, lane] = value >> np.uint64(shift) & np.uint64((1 << bits) - 1)
    return ids.reshape(-1)[:count]


class TokenFileWriter:
    """Writes documents to ``sink`` one after the other; ``close`` adds index and footer."""

    def __init__(self, sink: BinaryIO, bits: int):
        self.sink, self.bits = sink, bits
        self.offsets, self.position, self.n_ids = [], 0, 0
        self.held: list[np.ndarray] = []
        self.held_ids = 0
        self.index: list[pa.RecordBatch] = []

    def _write(self, ids: np.ndarray) -> None:
        data = pack_bits(ids, self.bits)
        self.offsets.append(self.position)
        self.position += len(data)
        self.sink.write(data)

    def add(self, keys: pa.Array, documents: list[np.ndarray]) -> None:
        """Append documents, named by ``keys``."""
        lengths = np.array([len(d) for d in documents], np.int64)
        self.index.append(pa.RecordBatch.from_arrays([keys, pa.array(lengths)], ["id", "n_tokens"]))
        self.held += documents
        self.held_ids += int(lengths.sum())
        self.n_ids += int(lengths.sum())
        if self.held_ids >= BLOCK_IDS:
            ids = np.concatenate(self.held)
            whole = len(ids) // BLOCK_IDS * BLOCK_IDS
            for i in range(0, whole, BLOCK_IDS):
                self._write(ids[i:i + BLOCK_IDS])
            self.held, self.held_ids = [ids[whole:]], len(ids) - whole

    def close(self) -> None:
        if self.held_ids:
            self._write(np.concatenate(self.held))
        stream = pa.BufferOutputStream()
        with pa.ipc.new_stream(stream, self.index[0].schema) as out:
            out.write_table(pa.Table.from_batches(self.index).combine_chunks())
        index = stream.getvalue()
        self.sink.write(np.array(self.offsets, "<u8").tobytes())
        self.sink.write(index)
        self.sink.write(FOOTER.pack(MAGIC, self.bits, BLOCK_IDS, self.n_ids, len(self.offsets), index.size))


class TokenFile:
    """Random access to the ids and documents of one file, given as a seekable source."""

    def __init__(self, source: BinaryIO):
        self.source = source
        end = source.seek(0, os.SEEK_END)
        source.seek(end - FOOTER.size)
        magic, self.bits, self.block_ids, self.n_ids, blocks, index = FOOTER.unpack(source.read(FOOTER.size))
        if magic != MAGIC:
            raise ValueError("not a token file")
        source.seek(end - FOOTER.size - index - 8 * blocks)
        data_end = source.tell()
        self.offsets = np.append(np.frombuffer(source.read(8 * blocks), "<u8").astype(np.int64), data_end)
        self.documents = pa.ipc.open_stream(source.read(index)).read_all()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the file; only the blocks that hold them are read."""
        if stop <= start:
            return np.empty(0, np.uint32)
        first, last = start // self.block_ids, (stop - 1) // self.block_ids
        self.source.seek(int(self.offsets[first]))
        data = self.source.read(int(self.offsets[last + 1] - self.offsets[first]))
        skip = first * self.block_ids
        return unpack_bits(data, self.bits, stop - skip)[start - skip:]


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str | None = None, end_id: int = 1,
                      id_col: str = "doc_id", text_col: str = "text",
                      section_ids: int = 1 << 22) -> DataFrame:
    """Tokenise all texts and write their ids in ascending order of document id.

    ``folder`` is a path or URI that all executors share and pyarrow can open
    (a mounted disk, ``file:``, ``hdfs:``, ``s3:``, ``gs:``).  One file is
    written per range of ids, under a name of its own for each attempt of a
    task: only the files that the result names belong to the corpus, so a lost
    executor leaves no half-written file in it.

    Returns the sections of the files, in which they can be read in parallel:
    ``file``, ``part`` (its place in the order), the first document and id in
    the file and their numbers: ``first_doc``, ``n_docs``, ``first_id`` and
    ``n_ids``.  A section has about ``section_ids`` ids, or one longer document.

    ``end_id`` ends every document.  Null texts count as empty.  Documents
    without an id come first, and those of one id are ordered by their text's
    hash; repeated rows are written each time.  Other columns are ignored; an
    empty table gives no sections.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                         F.xxhash64(text_col).alias("tie"), F.monotonically_increasing_id().alias("row"))
    order = [F.col("id").asc_nulls_first(), "tie", "row"]
    ordered = source.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "text")
    names = ["file", "part", "first_doc", "n_docs", "first_id", "n_ids"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        bits = max(1, (max(end_id, encoder.tokenizer.get_vocab_size() - 1)).bit_length())
        part, end = TaskContext.get().partitionId(), np.array([end_id], np.int32)
        batches = (b for b in batches if len(b))
        first = next(batches, None)
        if first is None:
            return
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"part-{part:06d}-{uuid.uuid4().hex}.ids"
        sections, doc, at = [[0, 0, 0, 0]], 0, 0
        with store.open_output_stream(f"{root}/{name}") as sink:
            writer = TokenFileWriter(sink, bits)
            for batch in (b for some in ([first], batches) for b in some):
                for rows in text_slices(batch):
                    coded = [np.concatenate([ids, end]) for ids in encoder.encode(rows.column(1))]
                    writer.add(rows.column(0), coded)
                    for ids in coded:
                        if sections[-1][3] and sections[-1][3] + len(ids) > section_ids:
                            sections.append([doc, 0, at, 0])
                        sections[-1][1] += 1
                        sections[-1][3] += len(ids)
                        doc, at = doc + 1, at + len(ids)
            writer.close()
        columns = np.array(sections, np.int64).T
        same = len(sections)
        yield pa.RecordBatch.from_arrays(
            [pa.array([f"{folder.rstrip('/')}/{name}"] * same), pa.array([part] * same, pa.int32()),
             *map(pa.array, columns)], names)

    return stored(ordered.mapInArrow(
        write, "file string, part int, first_doc bigint, n_docs bigint, first_id bigint, n_ids bigint"),
        "token_sections")


def read_token_files(sections: DataFrame, id_type: str = "bigint", id_col: str = "doc_id",
                     batch_ids: int = 1 << 20) -> DataFrame:
    """The documents of the files that ``write_token_files`` returned.

    One row per document: the id, ``start`` (the ids of all documents before
    it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).
    """
    files = sections.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    # One row per file is ordered here, whatever the number of documents.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("part", F.coalesce(F.sum("part_ids").over(before), F.lit(0)).alias("part_start"))
    placed = sections.join(files, "part").select("file", "first_doc", "n_docs", "first_id", "n_ids",
                                                 "part_start", "part")
    spread = placed.repartitionByRange(max(1, sections.count()), "part", "first_id")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            store, path = fs.FileSystem.from_uri(row["file"])
            with store.open_input_file(path) as source:
                file = TokenFile(source)
                docs = file.documents.slice(row["first_doc"], row["n_docs"]).combine_chunks()
                lengths = docs.column("n_tokens").to_numpy()
                ends = row["first_id"] + np.cumsum(lengths)
                starts, i = ends - lengths, 0
                while i < len(lengths):
                    j = max(i + 1, int(np.searchsorted(ends, starts[i] + batch_ids, "right")))
                    ids = file.ids(int(starts[i]), int(ends[j - 1])).astype("<u4")
                    cuts = (np.append(starts[i:j], ends[j - 1]) - starts[i]) * 4
                    texts = pa.LargeBinaryArray.from_buffers(
                        pa.large_binary(), j - i, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(ids)])
                    yield pa.RecordBatch.from_arrays(
                        [docs.column("id").slice(i, j - i).combine_chunks(), pa.array(starts[i:j] + row["part_start"]),
                         pa.array(lengths[i:j]), texts.cast(pa.binary())], ["id", "start", "n_tokens", "ids"])
                    i = j

    return spread.mapInArrow(read, f"id {id_type}, start bigint, n_tokens bigint, ids binary").withColumnRenamed(
        "id", id_col)
