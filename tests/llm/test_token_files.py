"""Token files by exact round trips.  All texts are made up."""

import io
import os

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm.packing import WordEncoder, text_slices
from tidemark.llm.token_files import BLOCK_IDS, TokenFile, TokenFileWriter, pack_bits, read_token_files, unpack_bits, \
    write_token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@settings(max_examples=80, deadline=None)
@given(st.integers(1, 32), st.lists(st.integers(0, 2**32 - 1), max_size=40))
def test_ids_survive_packing(bits, values):
    ids = np.array(values, np.uint64) % (1 << bits)
    packed = pack_bits(ids, bits)
    assert len(packed) == -(-len(ids) // 8) * bits
    assert unpack_bits(packed, bits, len(ids)).tolist() == ids.tolist()


def test_any_range_of_a_file_can_be_read():
    rng = np.random.default_rng(0)
    lengths = [1, BLOCK_IDS - 1, 5, 2 * BLOCK_IDS + 3, 0, 9]
    docs = [rng.integers(0, 1 << 13, n) for n in lengths]
    sink = io.BytesIO()
    writer = TokenFileWriter(sink, 13)
    writer.add(pa.array([1, None, 2]), docs[:3])
    writer.add(pa.array([3, 4, 5]), docs[3:])
    writer.close()
    file, ids = TokenFile(sink), np.concatenate(docs)
    assert file.n_ids == len(ids) and len(sink.getvalue()) < len(ids) * 13 / 8 + 1000
    assert file.documents.to_pydict() == {"id": [1, None, 2, 3, 4, 5], "n_tokens": lengths}
    for start, stop in ((0, len(ids)), (0, 0), (BLOCK_IDS - 2, BLOCK_IDS + 2), (len(ids) - 4, len(ids)), (7, 8)):
        assert file.ids(start, stop).tolist() == ids[start:stop].tolist()


def test_short_documents_are_coded_many_at_a_time():
    batch = pa.record_batch([pa.array(range(1000)), pa.array(["short"] * 900 + ["long " * 1000] * 100)], ["id", "text"])
    slices = list(text_slices(batch, rows=64, size=100_000))
    assert pa.Table.from_batches(slices).to_pydict() == batch.to_pydict()
    assert [len(s) for s in slices] == [896, 64, 40]


def test_documents_are_read_back_in_order(spark, scratch_dir):
    rows = [(3, "one two three", "x"), (1, None, None), (2, "", "y"), (5, "word " * 900, "z"), (5, "word " * 900, "z"),
            (4, "Ünï 中文", "q"), (None, "lost", "q")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string").repartition(3)
    sections = write_token_files(docs, scratch_dir, TOKENIZER, section_ids=500)
    read = read_token_files(sections, batch_ids=100).orderBy("start").collect()
    assert [r["doc_id"] for r in read] == [None, 1, 2, 3, 4, 5, 5]
    encoder, at = WordEncoder(TOKENIZER), 0
    for row, (_, text, _) in zip(read, sorted(rows, key=lambda r: r[0] or 0)):
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert ids == [*encoder.encode([text or ""])[0], 1]
        assert (row["start"], row["n_tokens"]) == (at, len(ids))
        at += len(ids)
    assert sections.filter("n_docs > 1 and n_ids > 500").isEmpty()
    assert read_token_files(write_token_files(docs.limit(0), scratch_dir, TOKENIZER)).count() == 0
