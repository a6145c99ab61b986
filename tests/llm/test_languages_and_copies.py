"""Languages beyond a few, and one document for each group of near copies.  All texts are made up."""

from __future__ import annotations

import random

from platewise.llm import language, simhash
from tests.conftest import spark


def sentence(draw: random.Random, letters: str) -> str:
    return " ".join("".join(draw.choices(letters, k=draw.randint(3, 8))) for _ in range(12))


def test_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "ALL_TEXTS", 1000)
    monkeypatch.setattr(language, "ALL_LANDMARKS", 600)
    draw = random.Random(2)
    alphabets = {f"l{i:03}": "".join(draw.sample("abcdefghijklmnopqrstuvwxyzäöüéèñçßøå", 5)) for i in range(250)}
    rows = [(i, sentence(draw, alphabets[lang]), lang) for i, lang in enumerate(list(alphabets) * 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(docs.where("doc_id < 1000"))
    assert len(model.names) == 250
    found = language.identify(docs.where("doc_id >= 1000"), model).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) > 0.9 * len(found)


def test_a_filter_on_the_language_does_not_predict_again(spark):
    draw = random.Random(4)
    rows = [(i, sentence(draw, "etaoinshr"), "en") for i in range(20)] + [(20, "12 ½ !!", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify(docs, language.learn_languages(docs)).where(f"lang_pred != '{language.UNKNOWN}'")
    assert found.count() == 20
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_signs_are_no_letters():
    assert not any(map(language.has_letter, [None, "", "½ ² ① 12 _ !"]))
    assert language.has_letter("½ é")


def test_one_row_of_each_group_stays(spark):
    draw = random.Random(3)
    texts = [sentence(draw, "etaoinshr") for _ in range(20)]
    rows = [(i, t, i) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, row int"
    single = simhash.drop_near_duplicates(spark.createDataFrame(rows + [(100 + i, t, i) for i, t in enumerate(texts)], schema))
    assert sorted(r["doc_id"] for r in single.collect()) == list(range(20))
    twice = simhash.drop_near_duplicates(spark.createDataFrame(rows + rows + [(None, texts[0], 7)], schema))
    assert twice.columns == ["doc_id", "text", "row"] and sorted(r["text"] for r in twice.collect()) == sorted(texts)
