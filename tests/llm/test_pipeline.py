"""Stages of the corpus pipeline on small corpora made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline
from platewise.llm import bpe
from tests.conftest import spark

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(draw: random.Random, words: int = 60) -> str:
    return " ".join("".join(draw.choices("etaoinshrdlu", k=draw.randint(3, 9))) for _ in range(words)) + "."


def corpus(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang, f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)], SCHEMA)


def test_missing_languages_are_filled_and_never_cost_documents(spark):
    draw = random.Random(1)
    texts = [prose(draw) for _ in range(40)] + [None, "", "12 ½ !!"]
    unlabelled = corpus(spark, texts, None)
    kept = corpus_pipeline.identify_language(spark, unlabelled, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(40)) and kept.columns == unlabelled.columns
    mixed = corpus(spark, texts[:20]).union(unlabelled.where("doc_id >= 20"))
    kept = corpus_pipeline.identify_language(spark, mixed, "").collect()
    assert len(kept) == 40 and {r["lang"] for r in kept} == {"en"}


def test_whole_pipeline(spark, tmp_path):
    draw = random.Random(2)
    texts = [prose(draw) for _ in range(60)]
    corpus(spark, texts + texts[:20] + [None]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # Copies are gone, all else is there, and tokens lead back to the texts.
    assert {r["text"] for r in rows} == set(texts)
    vocabulary = bpe.load_vocabulary()
    assert all(vocabulary.decode(bytes(r["tokens"])) == r["text"] for r in rows)


def test_empty_corpus(spark, tmp_path):
    corpus(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
