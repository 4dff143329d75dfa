"""Near-duplicate operators against brute force on small rows.  All texts are made up."""

import itertools
import random

import numpy as np
import xxhash

from tidemark.llm import embedding_dedup
from tidemark.llm.embedding_dedup import near_duplicate_vectors
from tidemark.llm.line_dedup import remove_repeated_lines
from tidemark.llm.links import spanning_links
from tidemark.llm.simhash_dedup import covering_masks, fingerprint_links, near_duplicate_groups, text_fingerprint
from tidemark.llm.tables import stored


def components(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_every_pair_within_the_radius_shares_a_table():
    masks = covering_masks(3)
    assert all(any(m & (1 << a | 1 << b | 1 << c) == 0 for m in masks)
               for a, b, c in itertools.combinations(range(64), 3))


def test_fingerprint_follows_its_definition():
    text = "One two  THREE\tfour five É six"
    words = "one two three four five É six".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert text_fingerprint(text, 4, chunk=3) % 2 ** 64 == want
    assert text_fingerprint("A b", 4) % 2 ** 64 == xxhash.xxh64_intdigest("a b", 42)
    assert text_fingerprint(None, 4) == text_fingerprint(" \n", 4) == 0


def test_fingerprint_links_connect_like_brute_force(spark):
    rng = random.Random(1)
    prints = {rng.getrandbits(63) for _ in range(40)}
    for base in list(prints)[:12]:
        for _ in range(12):
            prints.add(base ^ sum(1 << b for b in rng.sample(range(63), rng.randint(1, 5))))
    near = [(a, b) for a, b in itertools.combinations(sorted(prints), 2) if (a ^ b).bit_count() <= 4]
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint bigint")
    for block_rows in (4, 4096):
        links = [(r["a"], r["b"]) for r in fingerprint_links(df, 4, block_rows).collect()]
        assert components(prints, links) == components(prints, near)


def test_document_groups_on_odd_rows(spark):
    long = " ".join(f"word{i}" for i in range(3000))
    rows = [(5, long, "a"), (3, long + " end", "b"), (9, "", "c"), (7, None, "d"), (7, None, "d"),
            (None, long, "e"), (1, "something else entirely written here", None)]
    schema = "doc_id bigint, text string, component_id string"
    got = [(r["doc_id"], r["component_id"]) for r in near_duplicate_groups(spark.createDataFrame(rows, schema)).collect()]
    assert sorted(got, key=str) == sorted([(5, 3), (3, 3), (9, 7), (7, 7), (7, 7), (None, 3), (1, 1)], key=str)
    assert near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0


def test_spanning_links_keep_groups():
    rng = np.random.default_rng(0)
    near = rng.random((60, 60)) < 0.02
    near |= near.T
    at, low = spanning_links(60, lambda i, j: near[i:j], cells=200)
    want = components(range(60), [(int(a), int(b)) for a, b in zip(*np.nonzero(near))])
    got = dict(zip(range(60), range(60))) | dict(zip(at.tolist(), low.tolist()))
    assert got == want


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(12, 8))
    x = np.concatenate([x + rng.normal(size=x.shape) * s for s in (0, 0.1, 0.2, 0.3, 0.3)] + [x[:4]]).astype(np.float32)
    label = [i % 3 for i in range(len(x) - 4)] + [0, 1, 2, 0]
    rows = [(i, v.tolist(), l, 0) for i, (v, l) in enumerate(zip(x, label))]
    odd = [(900, None, 1, 0), (901, [0.0] * 8, 1, 0), (902, [float("nan")] * 8, 1, 0), (903, x[0].tolist(), None, 0),
           (904, [None] * 8, 1, 0), (905, [1.0], 1, 0), (906, [float("inf")] + [0.0] * 7, 1, 0)]
    schema = "vec_id bigint, embedding array<float>, label int, n_links int"
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.array(label)[:, None] == np.array(label)[None])
    np.fill_diagonal(near, False)
    want = components(range(len(x)), [(int(a), int(b)) for a, b in zip(*np.nonzero(near))])
    df = spark.createDataFrame(rows + odd, schema)
    for cell_rows in (5, 4096):
        got = {r["vec_id"]: r for r in near_duplicate_vectors(df, 0.93, cell_rows).collect()}
        assert [got[i]["n_links"] for i in range(len(x))] == near.sum(1).tolist()
        assert {i: got[i]["component_id"] for i in range(len(x))} == want
        assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(900, 907))
    assert near_duplicate_vectors(spark.createDataFrame([], schema), 0.93).count() == 0


def test_equal_vectors_keep_signed_zeros_and_repeated_ids_together(spark):
    rows = [(5, [0.0, 2.0], 1), (3, [-0.0, 2.0], 1), (4, [0.0, 2.0], 2), (3, [-0.0, 2.0], 1), (8, [2.0, -0.0], 1)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    got = sorted(tuple(r) for r in near_duplicate_vectors(df, 0.93).collect())
    assert got == [(3, 2, 3, True), (3, 2, 3, True), (4, 0, 4, True), (5, 2, 3, False), (8, 0, 8, True)]


def test_vectors_are_not_evaluated_again_for_each_component_or_comparison(spark, monkeypatch):
    plans = {}

    def stored_with_plan(df, name):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return stored(df, name)

    monkeypatch.setattr(embedding_dedup, "stored", stored_with_plan)
    df = spark.createDataFrame([(1, [1.0, 2.0], 1), (2, [2.0, 1.0], 1)], "vec_id bigint, embedding array<double>, label int")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        final = near_duplicate_vectors(df, 0.93)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SQRT(" in plans["vector_classes"] and "/ SQRT(" not in plans["vector_classes"]
    assert "Sort [_hash" in final and "Sort [label" not in final, final


def test_later_passages_go(spark):
    passage = "first line\nsecond line\n\nthird line\nfourth line"
    rows = [(2, f"own\n{passage}\nend", 1), (1, passage, 2), (3, "first line\nsecond line", 3), (4, None, 4),
            (5, "", 5), (None, "x\ny\nz", 6), (6, " x\r\ny\nz\nmore", 7), (7, "a\nb\nc\na\nb\nc", 8), (1, passage, 2)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, removed_lines int")
    got = sorted(((r["doc_id"], r["text"], r["removed_lines"]) for r in remove_repeated_lines(df).collect()), key=str)
    assert got == sorted([(1, passage, 0), (1, passage, 0), (2, "own\nend", 5), (3, rows[2][1], 0), (4, None, 0),
                          (5, "", 0), (None, "x\ny\nz", 0), (6, "more", 3), (7, "a\nb\nc", 3)], key=str)
    assert remove_repeated_lines(df.limit(0)).count() == 0


def test_vectors_of_many_cells_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(20, 6))
    x = centres[rng.integers(0, 20, 900)] + rng.normal(size=(900, 6)) * rng.choice([0.1, 0.3, 1.0], (900, 1))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.93
    np.fill_diagonal(near, False)
    want = components(range(900), [(int(a), int(b)) for a, b in zip(*np.nonzero(near))])
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)],
                               "vec_id bigint, embedding array<double>, label int")
    got = {r["vec_id"]: r for r in near_duplicate_vectors(df, 0.93, 30).collect()}
    assert [got[i]["n_links"] for i in range(900)] == near.sum(1).tolist()
    assert {i: got[i]["component_id"] for i in range(900)} == want


def test_cut_lines_equal_brute_force(spark):
    rng = random.Random(5)
    lines = ["a", "b", " b", "c\t", "", "  "]
    docs = [(i, "\n".join(rng.choices(lines, k=rng.randrange(25))), "own") for i in rng.sample(range(900), 80)]
    seen, want = set(), {}
    for name, text, _ in sorted(docs):
        parts = text.split("\n")
        filled = [(at, part.strip()) for at, part in enumerate(parts) if part.strip()]
        cut = set()
        for i in range(len(filled) - 2):
            window = tuple(part for _, part in filled[i:i + 3])
            if window in seen:
                cut |= set(range(filled[i][0], filled[i + 2][0] + 1))
            seen.add(window)
        want[name] = ("\n".join(part for at, part in enumerate(parts) if at not in cut), len(cut), "own")
    for extra in ("_lines", "_covered", "text_key", "cut_lines"):
        df = spark.createDataFrame(docs, f"doc_id int, text string, {extra} string")
        got = {r["doc_id"]: (r["text"], r["removed_lines"], r[extra]) for r in remove_repeated_lines(df).collect()}
        assert got == want
