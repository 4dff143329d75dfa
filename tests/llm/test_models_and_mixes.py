"""Models on held-out rows, searches against brute force, mixes and shards by their limits.

All texts are made up.
"""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm.language_id import fit_languages, id_fold, identify_languages
from tidemark.llm.mixing import cycled_weights, mix_sources
from tidemark.llm.nearest import nearest_neighbours
from tidemark.llm.sharding import assign_shards, write_shards
from tidemark.llm.toxicity import fit_sentences, score_toxicity

WORDS = {"en": "the and that with from which there house tree would", "de": "der und nicht mit ein ich haus baum würde schön",
         "fr": "le et que avec dans une être maison arbre était"}
DOCS = "doc_id bigint, text string, lang string, score string"


def sentences(rng, lang, n):
    return ". ".join(" ".join(rng.choices(WORDS[lang].split(), k=6)) for _ in range(n))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(3)
    rows = [(i, sentences(rng, lang, rng.randint(1, 9)), lang, None) for i, lang in enumerate(list(WORDS) * 60)]
    odd = [(900, None, "en", None), (901, "12 !!", "de", None), (902, "the tree " * 50_000, None, "x"), (None, "der baum", None, None)]
    docs = spark.createDataFrame(rows + odd, DOCS)
    held_out = id_fold("doc_id", 3) == 1
    got = identify_languages(docs, fit_languages(docs.filter(~held_out))).withColumn("held_out", held_out).collect()
    assert len(got) == len(rows) + 4
    tested = [r for r in got if r["held_out"] and (r["doc_id"] or 0) < 900]
    assert len(tested) > 30 and all(r["lang_pred"] == r["lang"] for r in tested)
    by_id = {r["doc_id"]: r for r in got}
    assert all((by_id[i]["lang_pred"], by_id[i]["score"], by_id[i]["rejected"]) == ("und", 0.0, True) for i in (900, 901))
    assert by_id[902]["lang_pred"] == "en" and by_id[None]["lang_pred"] == "de"
    nothing = identify_languages(docs, fit_languages(docs.limit(0)))
    assert {r["lang_pred"] for r in nothing.collect()} == {"und"}


def test_foreign_text_is_rejected(spark):
    rng = random.Random(4)
    docs = spark.createDataFrame([(i, sentences(rng, "en", 5), "en", None) for i in range(40)], DOCS)
    foreign = spark.createDataFrame([(1, "中文文本没有英文字母" * 5, None, None)], DOCS)
    assert identify_languages(foreign, fit_languages(docs)).first()["rejected"]


def test_texts_of_a_language_left_out_are_rejected(spark):
    # Made-up languages: words of syllables that partly occur in all of them.
    rng = random.Random(5)
    syllables = {"aa": "the an re in er on ing sh ou th at es", "bb": "der en sch ein er ung ich ach in be au es",
                 "cc": "que la ent ou re eau es on le eux an in"}
    def text(lang, words):
        return " ".join("".join(rng.choices(syllables[lang].split(), k=rng.randint(1, 3))) for _ in range(words))
    rows = [(i, text(lang, rng.randint(40, 400)), lang, None) for i, lang in enumerate(list(syllables) * 100)]
    rows += [(1000 + i, text(lang, 1), lang, None) for i, lang in enumerate(list(syllables) * 3)]
    docs = spark.createDataFrame(rows, DOCS)
    for left_out in syllables:
        model = fit_languages(docs.filter((F.col("lang") != left_out) & (F.col("doc_id") % 2 == 0)))
        got = identify_languages(docs.filter("doc_id % 2 = 1 and doc_id < 1000"), model).collect()
        foreign = [r["rejected"] for r in got if r["lang"] == left_out]
        known = [r["rejected"] for r in got if r["lang"] != left_out]
        assert sum(foreign) > 0.9 * len(foreign) and sum(known) <= 0.02 * len(known)


def test_toxic_sentences_are_found(spark):
    rng = random.Random(5)
    rows, labels = [], []
    for i in range(400):
        parts = sentences(rng, rng.choice(list(WORDS)), 6).split(". ")
        toxic = i % 4 == 0
        if toxic:
            parts[rng.randrange(6)] += " " + rng.choice(["badword", "worseword"])
        rows.append((i, ". ".join(parts), None, None))
        labels.append((i, int(toxic)))
    rows += [(900, None, None, None), (901, "", None, None), (902, "the tree. " * 20_000 + "badword.", None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    marks = spark.createDataFrame(labels + [(900, None)], "doc_id bigint, toxic int")
    model = fit_sentences(docs, marks.filter("doc_id < 300"))
    got = {r["doc_id"]: r for r in score_toxicity(docs, model).collect()}
    wrong = [i for i, t in labels[300:] if (got[i]["score"] >= 0.3) != bool(t)]
    assert len(wrong) <= 2
    found = [s for i, t in labels[300:] if t for s in got[i]["offending"]]
    assert found and all("badword" in s or "worseword" in s for s in found)
    assert got[900]["score"] == got[901]["score"] == 0.0 and got[902]["offending"] == ["badword."]
    assert score_toxicity(docs.limit(0), model).count() == 0
    assert fit_sentences(docs, marks.limit(0)).weights.any() == np.False_


def test_neighbours_reach_the_wanted_recall(spark):
    rng = np.random.default_rng(6)
    x = np.round(rng.normal(size=(600, 6)) + rng.integers(0, 4, (600, 1)) * 3, 3).astype(np.float32)
    x[300:330] = x[0]
    rows = [(i, v.tolist(), i) for i, v in enumerate(x)]
    odd = [(1000, None, 0), (1001, [0.0] * 6, 0), (1002, [float("nan")] * 6, 0), (1003, [1.0], 0)]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, score int")
    found = nearest_neighbours(df, F.col("vec_id") % 20 == 0, 10, sample_rows=400, leaf_rows=20, block_rows=150)
    got = defaultdict(list)
    for r in found.orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["score"], r["vec_id"]))
    hits = 0
    for q in range(0, 600, 20):
        far = np.sqrt(((x.astype(float) - x[q].astype(float)) ** 2).sum(1))
        want = sorted((far[i], i) for i in range(600) if i != q)[:10]
        assert len(got[q]) == 10 and got[q] == sorted(got[q])
        assert all(s == pytest.approx(far[i], abs=1e-12) for s, i in got[q])
        hits += len({i for _, i in want} & {i for _, i in got[q]})
    assert set(got) == set(range(0, 600, 20)) and hits >= 0.9 * 300
    assert got[0] == [(0.0, i) for i in range(300, 310)]
    few = nearest_neighbours(df.filter("vec_id < 3"), F.col("vec_id") == 0, 10).collect()
    assert {r["vec_id"] for r in few} == {1, 2}
    assert nearest_neighbours(df.limit(0), F.lit(True)).count() == 0


def test_many_queries_of_one_leaf_stream_past_its_rows(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(500, 3))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, 37)  # rows and queries of a block come in several batches
    try:
        found = nearest_neighbours(df, F.lit(True), 5, leaf_rows=500, block_rows=200)
        got = {(r["query_id"], r["rank"]): r["vec_id"] for r in found.collect()}
    finally:
        spark.conf.set(key, before)
    far = np.linalg.norm(x[:, None] - x[None], axis=2)
    np.fill_diagonal(far, np.inf)
    assert got == {(q, n + 1): i for q in range(500) for n, i in enumerate(far[q].argsort()[:5].tolist())}


def test_outliers_get_all_their_neighbours(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(7, 4))[np.arange(703) % 7]
    x[700:] += 1000
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    found = nearest_neighbours(df, F.lit(True), 10, leaf_rows=110)
    assert {r["count"] for r in found.groupBy("query_id").count().collect()} == {10}


def test_mix_meets_its_targets(spark):
    rng = random.Random(7)
    rows = [(i, "w " * int(rng.lognormvariate(4, 1)), rng.choice(["a", "a", "a", "b", "c", None]), "x") for i in range(900)]
    rows += [(2000, None, "a", "x"), (2001, "", "b", "x"), (None, "w w", "c", "x"), (5, rows[5][1], rows[5][2], "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size string")
    mix = mix_sources(docs, cycled_weights(docs, (3, 1, 2)), 1.5).collect()
    assert len(mix) == len(rows) and all(0 <= r["copies"] <= 2 for r in mix)
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in mix:
        size[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
    total = 1.5 * sum(size.values())
    weight, full = {"a": 3, "b": 1, "c": 2, None: 3}, set()
    while True:  # reshare what is above twice a source's size
        level = (total - sum(2 * size[s] for s in full)) / sum(w for s, w in weight.items() if s not in full)
        more = {s for s in weight if s not in full and level * weight[s] > 2 * size[s]}
        if not more:
            break
        full |= more
    for s in weight:
        assert target[s] == pytest.approx(2 * size[s] if s in full else level * weight[s])
        assert abs(taken[s] - target[s]) <= 0.01 * target[s] + 5
    again = mix_sources(docs.repartition(7), cycled_weights(docs, (3, 1, 2)), 1.5).collect()
    assert sorted(map(str, again)) == sorted(map(str, mix))
    assert mix_sources(docs.limit(0), cycled_weights(docs, (1,))).count() == 0


def test_only_large_shards_split(spark):
    rows = [(i, "x" * (i % 50), None) for i in range(2000)] + [(5000, "y" * 9000, None), (5001, None, None)]
    rows += [(6000, "z" * 400, None)] * 20
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, shard string")
    got = assign_shards(docs, 3000).collect()
    assert len(got) == len(rows)
    shards = defaultdict(list)
    for r in got:
        shards[r["shard"]].append(r)
    assert all(not b.startswith(a) for a in shards for b in shards if a != b)
    for name, held in shards.items():
        n = sum(r["n_bytes"] for r in held)
        assert {(r["shard_bytes"], r["depth"]) for r in held} == {(n, len(name))}
        assert n <= 3000 or len({r["doc_id"] for r in held if r["n_bytes"]}) == 1
        sibling = name[:-1] + str(1 - int(name[-1]))  # the parent was too large
        assert n + sum(r["n_bytes"] for s, rs in shards.items() if s.startswith(sibling) for r in rs) > 3000
    assert {r["shard"] for r in assign_shards(docs, 1 << 30).collect()} == {""}
    assert assign_shards(docs.limit(0), 10).count() == 0


def test_shards_equal_splitting_one_by_one(spark):
    rng = random.Random(11)
    rows = [(rng.randrange(300), "x" * rng.randrange(60)) for _ in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    bits = F.lpad(F.bin(F.xxhash64("doc_id", "text")), 64, "0").alias("bits")
    hashed = [(r["doc_id"], len(r["text"]), r["bits"]) for r in docs.select("*", bits).collect()]
    for limit in (70, 500, 4000):
        want, todo = [], [("", hashed)]
        while todo:
            shard, held = todo.pop()
            size = sum(n for _, n, _ in held)
            if size <= limit or len({b for *_, b in held}) == 1:
                # Rows that cannot be parted may be split off further before they are left alone.
                want += [(i, n, shard if size <= limit else None) for i, n, _ in held]
                continue
            todo += [(shard + bit, [r for r in held if r[2][len(shard)] == bit]) for bit in "01"]
        got = [(r["doc_id"], r["n_bytes"], r["shard"] if r["shard_bytes"] <= limit else None)
               for r in assign_shards(docs, limit).collect()]
        assert sorted(map(str, got)) == sorted(map(str, want))


def test_all_rows_are_written_to_their_shard_once(spark, scratch_dir):
    rows = [(None if i % 3 == 0 else i % 40, f"text {i} " * (i % 9)) for i in range(500)] + [(3, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    shards = assign_shards(docs, 2000)
    write_shards(docs, shards, f"{scratch_dir}/shards")
    written = spark.read.schema("doc_id bigint, text string, shard string").parquet(f"{scratch_dir}/shards").collect()
    assert sorted(map(str, [(r["doc_id"], r["text"]) for r in written])) == sorted(map(str, rows))
    size = defaultdict(int)
    for r in written:
        size[r["shard"]] += len(r["text"] or "")
    assert len(size) > 3 and size == {r["shard"]: r["shard_bytes"] for r in shards.collect()}
