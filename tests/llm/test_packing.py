"""Packing against the ``tokenizers`` library and against a search over all ways to cut."""

from __future__ import annotations

import os
from functools import cache

import numpy as np
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from platewise.llm import packing
from tests.conftest import spark


def check(pieces, texts: dict) -> None:
    """Every token of every text stands in one piece; sequences have no gaps."""
    vocabulary = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc, by_sequence = {}, {}
    for p in pieces:
        assert p["length"] == len(p["tokens"]) // 4 > 0
        by_doc.setdefault(p["doc_id"], []).append(p)
        by_sequence.setdefault(p["sequence_id"], []).append(p)
    assert by_doc.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = np.array([*vocabulary.encode(text or "", add_special_tokens=False).ids, packing.END], "<u4")
        own = sorted(by_doc[doc_id], key=lambda p: p["start"])
        assert b"".join(p["tokens"] for p in own) == ids.tobytes()
        assert [p["start"] for p in own] == [0, *np.cumsum([p["length"] for p in own])[:-1]]
        assert {p["doc_tokens"] for p in own} == {len(ids)}
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p["offset"])
        ends = np.cumsum([p["length"] for p in parts])
        assert [p["offset"] for p in parts] == [0, *ends[:-1]] and ends[-1] <= packing.WINDOW


def test_odd_texts(spark):
    texts = {0: None, 1: "", 2: "One. Two! <|endoftext|> Three?\nFour", 3: "word " * 5000, 4: "x" * 20_000,
             5: "今日は晴れ。明日は雨。" * 300, 6: " " * 1_500_000 + "end", 7: "A short sentence. " * 2000}
    texts |= {i: f"Document {i} is short. It ends here." for i in range(8, 400)}
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id long, text string, tokens string")
    check(packing.pack_documents(docs.repartition(3)).collect(), texts)
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_null_ids_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (9, "same"), (9, "same")], "doc_id long, text string").coalesce(1)
    got = packing.pack_documents(docs).collect()
    assert [r["doc_id"] for r in got].count(None) >= 1
    assert sum(r["length"] for r in got if r["doc_id"] == 9) == 4


def cost(length: int, window: int) -> int:
    return 0 if length & (length - 1) == 0 else window - length


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 16), st.integers(0, 9)), min_size=1, max_size=40))
def test_cheapest_cuts(steps):
    places = np.cumsum([0, *(s for s, _ in steps)])
    penalties = np.array([0, *(p for _, p in steps)])

    @cache
    def cheapest(j: int) -> int:
        return int(penalties[j]) + min(
            cheapest(i) + cost(int(places[j] - places[i]), 16) for i in range(j) if places[j] - places[i] <= 16) if j else 0

    cuts = packing.best_windows(places, penalties, window=16)
    assert cuts[0] == 0 and cuts[-1] == len(places) - 1
    lengths = np.diff(places[cuts])
    assert lengths.max() <= 16
    assert sum(cost(int(n), 16) for n in lengths) + int(penalties[cuts[1:]].sum()) == cheapest(len(places) - 1)


def test_little_padding(spark):
    texts = [f"Sentence number {i} of this text. " * (1 + i % 90) for i in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    lengths = packing.pack_documents(docs).groupBy("sequence_id").sum("length").collect()
    padding = sum(cost(r[1], packing.WINDOW) for r in lengths)
    assert padding < 0.02 * sum(r[1] for r in lengths)
