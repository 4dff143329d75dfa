"""Filter orders against applying the filters one by one.  All texts are made up."""

import random
import re
from collections import defaultdict
from itertools import permutations

from tidemark.llm.filter_audit import audit_quality_filters

DOCS = "doc_id bigint, text string, source string, content string, n bigint"
LABELS = "doc_id bigint, quality int, toxic int"


def failures(docs):
    first = {}
    for i, text, *_ in docs:
        if i is not None:
            first[text or ""] = min(first.get(text or "", i), i)
    for i, text, source, *_ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": i is not None and first[text] < i}
        yield i, source or "", {f for f in fails if fails[f]}


def test_every_order_equals_filtering_in_that_order(spark):
    rng = random.Random(3)
    words = ["w%d" % i for i in range(90)] + ["UP", "É", "a#b", "x"]
    texts = [None, "", " \t\n"] + [rng.choice([" ", "\n", "\t "]).join(rng.choices(words[:rng.choice([20, 94])],
                                                                            k=rng.choice([10, 49, 50, 80])))
                                  for _ in range(30)]
    docs = [(rng.choice([None, *range(60)]), rng.choice(texts), rng.choice(["a", "b", "", None]), "c", 5) for _ in range(120)]
    docs += docs[:5]
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 60, 2)] + [(None, 1, 1), (4, None, None), (5, 1, 0), (5, 0, 1)]
    good, toxic = ({i for i, *v in labels if i is not None and v[k] == 1} for k in (0, 1))
    rows, expected, removed = list(failures(docs)), {}, defaultdict(int)
    for part in {source for _, source, _ in rows}:
        mine = [(i, fails) for i, source, fails in rows if source == part]
        for order in permutations("ABCDE"):
            left = mine
            for step, f in enumerate(order, 1):
                gone = [(i, fails) for i, fails in left if f in fails]
                left = [(i, fails) for i, fails in left if f not in fails]
                removed[part, f] += len(gone)
                expected[part, "".join(order), step] = (
                    len(left), len(gone), sum(f in fails for _, fails in mine) - len(gone),
                    sum(fails == {f} for _, fails in mine), sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone))
    expected = {k: (*v, removed[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}
    found = audit_quality_filters(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)).collect()
    assert len(found) == len(expected) and {tuple(r[:3]): tuple(r[3:]) for r in found} == expected


def test_no_documents_and_no_labels(spark):
    docs = spark.createDataFrame([(1, "x", "s", "", 0)], DOCS)
    labels = spark.createDataFrame([], LABELS)
    assert audit_quality_filters(docs.limit(0), labels).count() == 0
    assert audit_quality_filters(docs, labels).count() == 600
