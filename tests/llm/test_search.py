"""Ranked word search against a plain scorer of all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from platewise.llm import search
from tests.conftest import spark

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def expected(docs, items, k: int) -> set:
    counts = [(d, Counter(terms(t))) for d, t in docs]
    n, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    rows = set()
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            m = 75 + 25 * sum(c.values()) * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if t in c)
            if score > 0:
                scores.append((-score, doc_id))
        rows |= {(str(item_id), i, d, -s) for i, (s, d) in enumerate(sorted(scores)[:k], 1)}
    return rows


def frames(spark, docs, items):
    return (spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, score int"),
            spark.createDataFrame(items, "item_id long, text string"))


def test_same_as_scoring_everything(spark, monkeypatch):
    # Small blocks, so that bounds from earlier blocks let later ones skip documents.
    monkeypatch.setattr(search, "BLOCK", 3000)
    draw = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["Été", "漢字", "don", "t"]

    def text(n: int) -> str:
        return " ".join(words[int(len(words) * draw.random() ** 2)] for _ in range(n))

    docs = [(i, text(draw.randint(1, 60))) for i in range(1500)]
    docs += [(2000, None), (2001, ""), (2002, "...!"), (2003, "W1 w1 W1-w2"), (2004, text(20_000))]
    docs += [(3000 + i, docs[5][1]) for i in range(40)]
    items = [(i, text(draw.randint(1, 30))) for i in range(30)]
    items += [(50, None), (51, "unseen words"), (52, "w1 w1 w1 w2"), (53, docs[5][1])]
    got = search.search_documents(*frames(spark, docs, items), k=7)
    assert {tuple(r) for r in got.collect()} == expected(docs, items, 7)


def test_several_groups_of_searches(spark, monkeypatch):
    monkeypatch.setattr(search, "SEARCHES", 3)
    docs = [(i, f"common word{i % 5} word{i % 7}") for i in range(50)]
    items = [(i, f"word{i} common") for i in range(10)]
    got = search.search_documents(*frames(spark, docs, items), k=4)
    assert {tuple(r) for r in got.collect()} == expected(docs, items, 4)


def test_nothing_to_search(spark):
    assert search.search_documents(*frames(spark, [], [(1, "a")])).count() == 0
    assert search.search_documents(*frames(spark, [(1, "a")], [])).count() == 0
    assert search.search_documents(*frames(spark, [(None, "a")], [(1, "a")])).count() == 0


def test_bounds_hold_and_pairs_tighten_them():
    one = search.Search("x", search.np.array([0, 1, 2]), search.np.array([1, 2, 1]))
    one.combine(search.np.array([10, 20, 30]), {(0, 1): 22, (1, 2): 30})
    # Alone the terms could add 10 + 40 + 30; the first two together add at most 2 * 22, the last two at most 2 * 30.
    assert one.bound.tolist() == [0, 10, 44, 70]
