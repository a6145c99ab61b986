"""Text quality scores from gradient-boosted trees over document statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.common import bounded_sample, fold, read_table, stored
from platewise.llm.trees import Columns, leaves_of

#: Labelled documents learned from at most.
TRAINING_ROWS = 20_000
TREES, DEPTH, BINS, RATE, LEAST_WEIGHT, PENALTY = 80, 4, 64, 0.15, 5.0, 1.0

#: Bytes counted together; each class is a share of the text's bytes.
CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz", "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789",
    "space": b" \t", "line": b"\n\r", "stop": b".,;:", "shout": b"!?", "quote": b"\"'()[]{}<>",
    "symbol": b"#$%&*+/=@\\^_`|~", "dash": b"-", "control": bytes([*range(9), *range(11, 13), *range(14, 32), 127]),
    "other": bytes(range(128, 256)),
}
_CLASS = np.zeros(256, np.int64)
for _i, _bytes in enumerate(CLASSES.values()):
    _CLASS[list(_bytes)] = _i


def statistics(text: str | None) -> np.ndarray:
    """Numbers that describe a text: length, kinds of characters, words, lines and repetition."""
    data = (text or "").encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    n = max(len(data), 1)
    share = counts[counts > 0] / n
    words, lines = data.split(), data.split(b"\n")
    w = max(len(words), 1)
    distinct = set(words)
    same = sum(map(bytes.__eq__, words, words[1:]))
    return np.array([
        *np.bincount(_CLASS, counts, minlength=len(CLASSES)) / n, np.log1p(len(data)), np.log1p(len(words)),
        -(share * np.log2(share)).sum(), len(data) / w, len(distinct) / w, np.log(w) - np.log(max(len(distinct), 1)),
        same / w, len(set(lines)) / len(lines), len(data) / len(lines), sum(map(bytes.isupper, distinct)) / w,
        max(map(len, words), default=0)], np.float32)


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``stats`` of every row; a null text has those of an empty one."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "stats": [statistics(t) for t in batch["text"]]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, stats array<float>")


@dataclass
class BoostedTrees:
    """Trees of equal depth, flattened: the children of node ``i`` are ``2 i + 1`` and ``2 i + 2``."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        """Learn the chance of label 1 by logistic loss over histograms of each column."""
        mean = float(np.clip(y.mean(), 0.01, 0.99)) if len(y) else 0.5
        inner, leaves = 2 ** DEPTH - 1, 2 ** DEPTH
        feature = np.zeros((TREES, inner), np.int64)
        threshold = np.full((TREES, inner), np.inf, np.float32)
        value = np.zeros((TREES, leaves))
        model = cls(float(np.log(mean / (1 - mean))), feature, threshold, value)
        if not len(y):
            return model
        columns = Columns(x, BINS)
        margin = np.full(len(y), model.base)
        for tree in range(TREES):
            p = 1 / (1 + np.exp(-margin))
            slope, weight = y - p, p * (1 - p)
            feature[tree], threshold[tree], leaf = columns.grow(slope, weight, DEPTH, PENALTY, LEAST_WEIGHT)
            value[tree] = RATE * np.bincount(leaf, slope, minlength=leaves) / (
                np.bincount(leaf, weight, minlength=leaves) + PENALTY)
            margin += value[tree, leaf]
        return model

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row; all rows walk down a tree together."""
        margin = np.full(len(x), self.base)
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            margin += value[leaves_of(x, feature, threshold)]
        return 1 / (1 + np.exp(-margin))


def learn_quality(stats: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> BoostedTrees:
    """Fit trees on the labelled documents (``doc_id``, ``quality`` 0 or 1), at most about ``rows`` of them.

    Null labels teach nothing, and several labels of one document count as
    their mean.  Without labels, every text scores 0.5.
    """
    labels = labels.where("quality is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.avg("quality").alias("quality"))
    known = bounded_sample(labels, F.col("doc_id"), rows)
    sample = stats.join(known, "doc_id").orderBy("doc_id").toPandas()
    return BoostedTrees.fit(np.array(sample["stats"].tolist(), np.float32), sample["quality"].to_numpy(float))


def score_quality(stats: DataFrame, model: BoostedTrees) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row of ``stats``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                scores = model.predict(np.array(batch["stats"].tolist(), np.float32))
                yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores})

    return stats.mapInPandas(run, "doc_id long, score double")


def document_quality(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    stats = stored(document_statistics(read_table(spark, tables_dir, "documents")))
    labels = read_table(spark, tables_dir, "labels").where(fold(F.col("doc_id")) != 0)
    scored = score_quality(stats, learn_quality(stats, labels))
    return scored.select(
        "doc_id", F.coalesce(fold(F.col("doc_id")) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
