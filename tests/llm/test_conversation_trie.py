"""The conversation trie and its list ranking against brute force.  All turns are made up."""

import hashlib
import random
from collections import defaultdict

from tidemark.llm.conversation_trie import conversation_trie, end_digests
from tidemark.llm.list_ranking import suffix_sums

SCHEMA = "conv_id bigint, turn bigint, role string, text string, node string"


def test_sums_along_several_lists(spark):
    rng, rows, expected = random.Random(1), [], {}
    ids = rng.sample(range(1 << 40), 300)
    for chain in (ids[:250], ids[250:251], ids[251:]):
        total = 0
        for element, after in zip(chain[::-1], [None, *chain[::-1]]):
            weight = rng.randrange(100)
            total += weight
            rows.append((element, after, 1, weight))
            expected[element] = total
    links = spark.createDataFrame(rows, "id bigint, next bigint, prev bigint, leaves bigint")
    for local_rows in (1000, 20):
        found = suffix_sums(links, ["prev", "leaves"], local_rows).collect()
        assert {r["id"]: r["leaves"] for r in found} == expected
    assert suffix_sums(links.limit(0), ["leaves"]).count() == 0


def brute_force(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for name, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(name)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
    leaves, saved, found = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
        ends = ",".join(str(m) for m in sorted(members[node]) if len(conversations[m]) == len(node))
        found.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                   len(below), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest() if ends else None))
    return found


def test_nodes_equal_brute_force(spark):
    rng = random.Random(2)
    texts, roles = ["", "hi", "how are you", "中文 é"], ["user", "assistant", ""]
    chats = {i: tuple((rng.choice(roles[:2]), rng.choice(texts)) for _ in range(rng.randrange(6))) for i in range(60)}
    chats[60], chats[61] = (("", ""), ("user", "")), (("", ""), ("user", ""))
    rows = [(i, t if t else None, role or None, text or None, "other") for i, turns in chats.items()
            for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    names = spark.createDataFrame([(i,) for i in chats], "conv_id bigint")
    nodes, ends = conversation_trie(turns, names, local_rows=16)
    got = nodes.join(end_digests(ends, run_ids=3), "node", "left").toPandas()
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    found = {tuple(None if v != v else v for v in row) for row in got[columns].itertuples(index=False)}
    assert found == brute_force(chats) and len(got) == len(found)
    # A subtree is what the tour enters between a node's arcs.
    for row in got.itertuples():
        inside = got[(got["enter_at"] >= row.enter_at) & (got["exit_at"] <= row.exit_at)]
        assert (inside["n_children"] == 0).sum() == row.n_leaves


def test_repeats_and_missing_ids(spark):
    rows = [(1, 0, "user", "a", ""), (1, 0, "user", "a", ""), (None, 0, "user", "a", ""), (None, None, "user", "b", "")]
    nodes, ends = conversation_trie(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r["depth"], r["n_convs"]) for r in nodes.collect()) == [(0, 2), (1, 1), (1, 1), (2, 1), (2, 1)]
    assert ends.count() == 2
    empty, none = conversation_trie(spark.createDataFrame([], SCHEMA))
    assert empty.count() == 0 and none.count() == 0
