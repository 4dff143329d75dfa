"""Credit for traffic sources against a plain walk over each user's events and a direct solution."""

import json
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq

from tidemark.plans import attribution


def plain_steps(events):
    """Counts of (from, to) over whole paths; ``events`` holds (user, order key, ref, bought)."""
    users = defaultdict(list)
    for user, at, ref, bought in events:
        users[user].append((at, ref, bought))
    steps = Counter()
    for rows in users.values():
        path = []
        for _, ref, bought in sorted(rows, key=lambda row: row[0]):
            path += [("ref", ref)] if ref is not None else []
            if bought:
                steps.update(zip([("start",), *path], [*path, ("purchase",)]) if path else [])
                path = []
        steps.update(zip([("start",), *path], [*path, ("none",)]) if path else [])
    return steps


def direct_effects(steps):
    """Removal effects by solving the chain anew for every source left out."""
    refs = sorted({a for a, _ in steps if a[0] == "ref"})
    states = [("start",), *refs]
    totals = Counter()
    for (a, _), n in steps.items():
        totals[a] += n

    def chance(without=None):
        moves, buys = np.zeros((len(states), len(states))), np.zeros(len(states))
        for (a, b), n in steps.items():
            if b == ("purchase",):
                buys[states.index(a)] = n / totals[a]
            elif b != ("none",) and b != without:
                moves[states.index(a), states.index(b)] = n / totals[a]
        return np.linalg.solve(np.eye(len(states)) - moves, buys)[0]

    if not refs:
        return {}
    whole = chance()
    if whole == 0:
        return {r[1]: (None, None) for r in refs}
    effects = {r[1]: 1 - chance(r) / whole for r in refs}
    return {r: (e, e / sum(effects.values())) for r, e in effects.items()}


def assert_effects(got, want):
    got = {r["ref"]: (r["removal_effect"], r["credit"]) for r in got.collect()}
    assert got.keys() == want.keys()
    for ref, values in want.items():
        assert values == got[ref] or np.allclose(got[ref], values, rtol=1e-9, atol=1e-9), ref


def event_rows(spark, rows):
    """Clean events, made up for the test, from (user, second, ref, bought)."""
    data = [(i, user, second, "purchase" if bought else "page_view", "{}" if ref is None else json.dumps({"ref": ref}))
            for i, (user, second, ref, bought) in enumerate(rows)]
    return (spark.createDataFrame(data, "event_id bigint, user_id bigint, s bigint, event_type string, props string")
                 .selectExpr("event_id", "user_id", "timestamp_seconds(s) as event_ts", "event_type", "props"))


def test_random_paths_match_direct_solution(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(12), rng.randrange(40_000), rng.choice(["a", "b", "c", "", "purchase", None]),
             rng.random() < 0.2) for _ in range(400)]
    want = direct_effects(plain_steps([(u, (s, i), r, b) for i, (u, s, r, b) in enumerate(rows)]))
    assert len(want) == 5
    assert_effects(attribution.removal_effects(attribution.source_steps(event_rows(spark, rows))), want)


def test_one_very_long_path(spark):
    rows = [(1, 60 * i, "ab"[i % 3 == 0], i == 2999) for i in range(3000)]
    want = direct_effects(plain_steps([(u, s, r, b) for u, s, r, b in rows]))
    assert_effects(attribution.removal_effects(attribution.source_steps(event_rows(spark, rows))), want)


def test_no_purchase_gives_no_credit(spark):
    steps = attribution.source_steps(event_rows(spark, [(1, 1, "a", False), (1, 2, "b", False), (2, 5, None, True)]))
    assert {tuple(r) for r in attribution.removal_effects(steps).collect()} == {("a", None, None), ("b", None, None)}


def ref_of(props):
    try:
        value = json.loads(props)
    except (TypeError, ValueError):
        return None
    ref = value.get("ref") if isinstance(value, dict) else None
    return ref if isinstance(ref, str) else None


def test_sample_tables_match_direct_solution(spark, sf001):
    first = {}
    for row in pq.read_table(f"{sf001}/web_events.parquet").to_pylist():
        if row["event_id"] not in first or row["ingest_ts"] < first[row["event_id"]]["ingest_ts"]:
            first[row["event_id"]] = row
    events = [(r["user_id"], (r["event_ts"], r["event_id"]), ref_of(r["props"]),
               r["event_type"].strip().lower() == "purchase") for r in first.values() if r["user_id"] is not None]
    assert_effects(attribution.source_attribution(spark, sf001), direct_effects(plain_steps(events)))
