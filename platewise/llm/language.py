"""Language identification with string kernels.

Two texts are as similar as the share of character n-grams (one to three
characters) that both contain.  A bounded set of landmark texts stands in for all
training texts (Nystroem approximation), one ridge regression per language is
fitted on the similarities to them, and documents are scored in batches with
one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.common import fold, read_table

#: N-grams are hashed into so many slots.
SLOTS = 1 << 15
#: Training texts and landmarks for each language, and for all languages together.
TEXTS, LANDMARKS = 400, 64
ALL_TEXTS, ALL_LANDMARKS = 40_000, 2_048
RIDGE = 1e-3
#: Documents scored in one matrix product.
BATCH = 64
UNKNOWN = "und"


def mark_ngrams(text: str, present: np.ndarray) -> None:
    """Set the slots of the text's n-grams; case is ignored."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    gram = codes * np.uint32(0x9E3779B1)
    present[gram >> np.uint32(17)] = True
    for _ in range(2):
        if len(gram) < 2:
            break
        gram = (gram[:-1] ^ codes[len(codes) - len(gram) + 1:]) * np.uint32(0x85EBCA6B) + np.uint32(1)
        present[gram >> np.uint32(17)] = True


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


@dataclass
class LanguageModel:
    """Names of the languages and the weight of each n-gram slot for each of them.

    The similarities to the landmarks enter the regressions linearly, so
    landmarks and regression weights are held as their product.
    """

    names: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, labels: Iterable[str], slots: Iterable[np.ndarray]) -> LanguageModel:
        """Learn from the languages of texts and the n-gram slots each text contains."""
        labels, slots = np.array(list(labels), object), list(slots)
        names = sorted(set(labels))
        if not names:
            return cls([], np.zeros((SLOTS, 0), np.float32))
        most = max(1, min(LANDMARKS, ALL_LANDMARKS // len(names)))
        chosen = np.concatenate([np.flatnonzero(labels == name)[:most] for name in names])
        landmarks = np.zeros((len(chosen), SLOTS), np.float32)
        for row, i in zip(landmarks, chosen):
            row[slots[i]] = 1 / np.sqrt(max(len(slots[i]), 1))
        shared = np.array([landmarks[:, s].sum(1) / np.sqrt(max(len(s), 1)) for s in slots])
        values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
        kept = values > 1e-6 * values[-1]
        project = vectors[:, kept] / np.sqrt(values[kept])
        points = shared @ project
        wanted = (labels[:, None] == np.array(names, object)).astype(np.float64)
        share = np.sqrt(wanted.sum(0)[wanted.argmax(1)])[:, None]
        points, wanted = points / share, wanted / share
        ridge = np.linalg.solve(points.T @ points + RIDGE * np.eye(points.shape[1]), points.T @ wanted)
        return cls(names, (landmarks.T @ (project @ ridge)).astype(np.float32))

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Most similar language of each text and its score from 0 to 1."""
        present = np.zeros((len(texts), SLOTS), bool)
        known = np.array([has_letter(t) and bool(self.names) for t in texts], bool)
        for i in np.flatnonzero(known):
            mark_ngrams(texts[i], present[i])
        if not known.any():
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        scores = present.astype(np.float32) @ self.weights
        scores /= np.sqrt(np.maximum(present.sum(1), 1))[:, None]
        best = scores.argmax(1)
        top = np.where(known, np.clip(scores[np.arange(len(texts)), best], 0, 1), 0.0)
        return [self.names[b] if k else UNKNOWN for b, k in zip(best, known)], top.astype(np.float64)


def learn_languages(docs: DataFrame, texts: int = TEXTS) -> LanguageModel:
    """Fit a model on about ``texts`` documents per language of ``docs`` (``text``, ``lang``).

    With more than ``ALL_TEXTS / texts`` languages, each has fewer.  The sample is picked by a hash of
    id and language.  Texts without a letter and null languages teach nothing.
    """
    docs = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text", "lang").where("lang is not null")
    counts = docs.groupBy("lang").count().collect()
    if not counts:
        return LanguageModel.fit([], [])
    texts = min(texts, max(1, ALL_TEXTS // len(counts)))
    # From an Arrow table, as rows of Python objects would start a second set of Python workers.
    picked = docs.sparkSession.createDataFrame(pa.table({
        "lang": pa.array([lang for lang, _ in counts], pa.string()),
        "below": pa.array([int(min(1.0, texts / n) * (1 << 40)) for _, n in counts], pa.int64())}))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            slots = []
            for text in batch["text"]:
                present = np.zeros(SLOTS, bool)
                if has_letter(text):
                    mark_ngrams(text, present)
                slots.append(np.flatnonzero(present).astype(np.int32))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang": batch["lang"], "slots": slots})

    sample = docs.join(F.broadcast(picked), "lang").where(
        F.pmod(F.xxhash64("doc_id", "lang"), F.lit(1 << 40)) < F.col("below"))
    rows = sample.select("doc_id", "lang", "text").mapInPandas(run, "doc_id string, lang string, slots array<int>")
    rows = sorted(rows.where(F.size("slots") > 0).collect(), key=lambda r: (r.lang, r.doc_id or "", len(r.slots)))
    return LanguageModel.fit([r.lang for r in rows], [np.array(r.slots) for r in rows])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score``; columns of these names are replaced.

    ``lang_pred`` is ``und`` with score 0 for null texts and texts without a letter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [shared.value.predict(list(texts[i:i + BATCH])) for i in range(0, len(texts), BATCH)]
            yield pd.DataFrame({"lang": [x for names, _ in parts for x in names],
                                "score": np.concatenate([s for _, s in parts] or [np.empty(0)])})

    names = [f"`{c.replace('`', '``')}`" for c in docs.columns if c.lower() not in ("lang_pred", "lang_score")]
    # A deterministic function would run again, in further workers, for a filter on its result.
    found = docs.select(*names, predict.asNondeterministic()("text").alias("lang_pred"))
    return found.select(*names, F.col("lang_pred.lang").alias("lang_pred"), F.col("lang_pred.score").alias("lang_score"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = learn_languages(docs.where(fold(F.col("doc_id")) != 0))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(fold(F.col("doc_id")) == 0, F.lit(False)).alias("held_out"), "lang_pred",
        F.col("lang_score").alias("score"))
