"""Packing against plain tokenizing, and chats by reading examples back.  All texts are made up."""

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.llm.chat_format import chat_examples, conversation_digests, escape, read_turns, unescape
from tidemark.llm.packing import Limits, Packer, WordEncoder, pack_texts

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id bigint, text string, ids string"


def test_words_encode_like_whole_texts():
    encoder = WordEncoder(TOKENIZER)
    texts = ["", " \t\n", "Don't STOP, É\x1c x 12,3 ΣΑΣ", "a <|endoftext|> B <|STARTOFTEXT|>", "中文, ok"] * 2
    whole = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [x.tolist() for x in encoder.encode(texts)] == whole


def test_letters_are_learned_once_whatever_punctuation_follows():
    encoder = WordEncoder(TOKENIZER)
    texts = ["Paper, paper paper. PAPER's (paper) été! été", None, "paper?! e\u0301te\u0301, É."]
    whole = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [x.tolist() for x in encoder.encode(texts)] == whole
    assert [w.decode() for w in encoder.known if w.startswith((b"paper", "été".encode()))] == ["paper", "été"]


def test_a_full_cache_forgets_rare_words_only():
    rng = np.random.default_rng(3)
    encoder = WordEncoder(TOKENIZER, cache_bytes=20_000)
    for _ in range(40):
        texts = [" ".join(f"often{a} rare{b}" for a, b in zip(rng.integers(0, 9, 5), rng.integers(0, 10**6, 5)))
                 for _ in range(4)]
        whole = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
        assert [x.tolist() for x in encoder.encode(texts)] == whole
        assert encoder.held_bytes < 30_000
    assert sum(word.startswith(b"often") for word in encoder.known) == 9


def test_pieces_rebuild_every_document(spark):
    rows = [(1, "one two three", "x"), (2, None, None), (3, "", "y"), (4, "word " * 900, "z"),
            (4, "word " * 900, "z"), (None, "lost", "q")]
    limits = Limits(tokens=128, segments=4, loss_tokens=100)
    pieces = pack_texts(spark.createDataFrame(rows, SCHEMA).coalesce(1), TOKENIZER, limits).toPandas()
    for _, group in pieces.groupby("sequence_id"):
        group = group.sort_values("offset")
        assert group["length"].sum() <= 128 and len(group) <= 4 and group["loss_tokens"].sum() <= 100
        assert group["offset"].tolist() == [0, *np.cumsum(group["length"])[:-1]]
    encoder = WordEncoder(TOKENIZER)
    for doc, text in ((1, "one two three"), (2, ""), (3, "")):
        ids = b"".join(pieces[pieces["doc_id"] == doc].sort_values("start")["ids"].map(bytes))
        assert np.frombuffer(ids, "<i4").tolist() == [*encoder.encode([text])[0], 1]
    assert pieces[pieces["doc_id"] == 4]["length"].sum() == 2 * 901
    assert pack_texts(spark.createDataFrame([], SCHEMA), TOKENIZER).count() == 0


def test_prompts_bear_no_loss(spark):
    docs = spark.createDataFrame([(1, "a b c", "d e")], "doc_id bigint, prompt string, text string")
    row = pack_texts(docs, TOKENIZER, prompt_col="prompt").first()
    assert (row["doc_tokens"], row["loss_tokens"]) == (6, 3)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 50), st.integers(0, 50)), max_size=40))
def test_packer_keeps_all_limits(sizes):
    tokens = np.array([a + b for a, b in sizes], np.int64)
    loss = np.array([b for _, b in sizes], np.int64)
    limits = Limits(tokens=32, segments=3, loss_tokens=16, min_cut=2)
    pieces = Packer(limits).place(tokens, loss)
    placed, bins = np.zeros(len(sizes), int), {}
    for i, start, length, sequence, offset in pieces:
        assert start == placed[i] and length > 0
        bearing = max(0, start + length - max(start, sizes[i][0]))
        used = bins.setdefault(sequence, [0, 0, 0])
        assert offset == used[0]
        bins[sequence] = [used[0] + length, used[1] + 1, used[2] + bearing]
        placed[i] += length
    assert placed.tolist() == tokens.tolist()
    assert all(a <= 32 and b <= 3 and c <= 16 for a, b, c in bins.values())


CHAT = "conv_id bigint, turn bigint, role string, text string, turns string"


def test_each_reply_is_trained_on_once(spark):
    nasty = r"a <|end|> b <\|text|> \ <\\|"
    rows = [(1, 0, "system", "be kind", "x"), (1, 1, "user", nasty, "x"), (1, 2, "assistant", nasty, "x"),
            (1, 3, "user", None, "x"), (1, 4, "assistant", "", "x"), (1, 5, "user", "bye", "x"),
            (2, None, None, "alone", None), (None, 1, "assistant", "no id", None)]
    examples = chat_examples(spark.createDataFrame(rows, CHAT))
    got = {(r["conv_id"], r["last_turn"]): r for r in examples.withColumn("turns", read_turns(F.col("text"))).collect()}
    assert set(got) == {(1, 2), (1, 4), (1, 5), (2, 0), (None, 0)}
    assert [tuple(t) for t in got[1, 5]["turns"]] == [(r[2] or "", r[3] or "") for r in rows[:6]]
    assert got[1, 5]["loss_length"] == 0 and got[2, 0]["loss_length"] == 0
    text, start, length = (got[1, 2][c] for c in ("text", "loss_start", "loss_length"))
    assert text[start:start + length] == text[text.rindex("<|text|>") + 8:-len("<|end|>")]
    digest = {r["conv_id"]: r for r in conversation_digests(examples).collect()}
    assert (digest[1]["n_turns"], digest[1]["loss_chars"]) == (6, len(nasty))
    assert chat_examples(spark.createDataFrame([], CHAT)).count() == 0


def test_escaping_undoes_exactly(spark):
    texts = ["", "<|", r"<\|", r"<\\|<|", "<<||", "|<", r"\<|\|", "<|end|>"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for row in df.select("t", escape(F.col("t")).alias("e"), unescape(escape(F.col("t"))).alias("u")).collect():
        assert row["u"] == row["t"] and "<|" not in row["e"]
