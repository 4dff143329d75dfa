"""The document pipeline stage by stage, with odd rows.  All texts are made up."""

import random

from corpus_pipeline import STAGES

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_stages_keep_clean_documents_and_columns(spark, scratch_dir):
    rng = random.Random(8)
    words = ["tree", "house", "river", "stone", "cloud", "light", "green", "small", "walks", "under"]
    text = lambda: "\n".join(" ".join(rng.choices(words, k=12)) for _ in range(8))
    rows = [(i, text(), "en", f"s{i % 3}", 1) for i in range(60)]
    rows += [(100, rows[0][1], "en", "s0", 1), (101, None, "en", None, None), (102, "", None, "s1", 0),
             (None, text(), None, None, None), (7, rows[7][1], "en", "s1", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = []
    for i, (_, stage) in enumerate(STAGES):
        path = f"{scratch_dir}/{i}"
        stage(spark, docs, scratch_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        kept.append({r["doc_id"] for r in docs.select("doc_id").collect()})
        if i < 4:
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    clean = set(range(60)) | {None}
    assert kept[0] == clean | {100} == kept[1]
    assert kept[2] in (clean, clean | {100})  # the copy is empty once its lines are cut
    assert len(kept[3]) > 30 and kept[4] == kept[3]


def test_extra_columns_keep_their_names_and_values(spark, scratch_dir):
    rng = random.Random(12)
    extra = ["copies", "copy", "row_key", "_lines", "score", "rejected", "lang_pred", "removed_lines", "text_key", "weight"]
    rows = [(i, " ".join(rng.choices(["tree", "house", "river", "stone", "cloud"], k=30)), "en", "s", 1, *["own"] * len(extra))
            for i in range(12)]
    docs = spark.createDataFrame(rows, SCHEMA + "".join(f", {name} string" for name in extra))
    for _, stage in STAGES[:4]:
        got = stage(spark, docs, scratch_dir)
        assert got.columns == docs.columns and {tuple(r)[5:] for r in got.collect()} == {("own",) * len(extra)}


def test_stages_on_an_empty_table(spark, scratch_dir):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in STAGES:
        docs = stage(spark, docs, scratch_dir)
        assert docs.count() == 0


def test_different_texts_without_an_id_or_with_the_same_one_stay(spark, scratch_dir):
    rng = random.Random(9)
    text = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(80))
    texts = [text() for _ in range(40)]
    rows = [(None if i < 20 else 7 if i < 30 else i, t, "en", "s", len(t)) for i, t in enumerate(texts)]
    rows += [rows[0], rows[25], (None, texts[35], "en", "s", 1), (3, texts[1], "en", "s", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    stages = dict(STAGES)
    kept = stages["near-duplicate removal"](spark, docs, scratch_dir)
    got = sorted((r["text"], r["doc_id"]) for r in kept.collect() if r["doc_id"] is not None)
    assert sorted(r["text"] for r in kept.collect()) == sorted(texts)
    assert got == sorted((t, i) for i, t, *_ in rows[20:30] + rows[30:40] + rows[-1:])
    mixed = [r["text"] for r in stages["source mixing"](spark, kept, scratch_dir).collect()]
    assert {mixed.count(t) for t in texts[:20]} == {mixed.count(t) for t in texts[20:30]} == {1, 2}
