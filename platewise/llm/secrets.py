"""Find secrets in texts and sort out false alarms with a random forest.

A scan lists every string that could be a key or password.  The forest then
judges each finding by its length, the transitions between its characters, how
much of it dictionary words cover, whether it is part of a path, and its
neighbouring words.  It learns from findings that someone has labelled, or
from those that ``label_findings`` is sure of.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.common import bounded_sample, text_slices
from platewise.llm.trees import Columns, leaves_of

#: Shortest string that is looked at.
SHORTEST = 8
#: Labelled findings learned from at most, and words in the dictionary.
TRAINING_ROWS, DICTIONARY_WORDS = 20_000, 20_000
TREES, DEPTH, BINS, TRIED = 60, 6, 32, 6
#: Names that often stand before a secret.
NAMES = ("password", "passwd", "pwd", "secret", "token", "key", "auth", "credential", "bearer")

_STRING = r"A-Za-z0-9_+/=\-"
#: A string with a digit, or any value that is assigned to a name.
CANDIDATE = re.compile(rf"(?<![{_STRING}])(?=[A-Za-z_+/=\-]{{0,64}}[0-9])[{_STRING}]{{{SHORTEST},}}"
                       rf"|(?<=[=:])[\"' ]{{0,3}}([^\s\"']{{{SHORTEST},}})")
#: A name and "=" in front of a value, which belong to the text before it.
_NAME = re.compile(r"[A-Za-z_][A-Za-z0-9_\-]*=(?=[^=].{7})")
#: Formats of well-known keys; what stands before a secret; what stands before a hash; phone, card and other numbers.
KEY_FORMAT = r"^(AKIA[0-9A-Z]{16}|gh[oprsu]_[A-Za-z0-9]{36})$"
NAMED = rf"(?i)({'|'.join(NAMES)})[\w\-]*[\"']?\s*[=:]\s*[\"']?$|bearer\s+$"
HASH_NAMED = r"(?i)\b(commit|revision|checksum|digest|etag|md5|sha-?\d*)\s*[=:]?\s*[\"']?$"
NUMBER = r"^[0-9\-/]+$"
_HAS_CANDIDATE = re.compile(r"[0-9=:]")
_WORD = re.compile(r"[A-Za-z]{3,}")


def find_candidates(text: str) -> list[tuple[int, str, str, str]]:
    """(offset, string, text before, text after) of everything that could be a secret."""
    found, end = [], 0
    for mark in _HAS_CANDIDATE.finditer(text):
        if mark.start() < end:
            continue
        begin = max(text.rfind(c, end, mark.start()) for c in " \n\t") + 1
        match = CANDIDATE.search(text, max(begin, end))
        if match is None:
            break
        group = 1 if match.group(1) else 0
        start, end = match.span(group)
        name = _NAME.match(text, start, end)
        start = name.end() if name else start
        found.append((start, text[start:end], text[max(0, start - 40):start], text[end:end + 40]))
    return found


def _kind(c: str) -> int:
    return 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3


def describe(string: str, before: str, after: str, dictionary: frozenset[str]) -> list[float]:
    """What the forest sees of a finding."""
    n = len(string)
    kinds = [_kind(c) for c in string]
    moves = Counter(zip(kinds, kinds[1:]))
    covered, at, low = 0, 0, string.lower()
    while at < n:
        size = next((s for s in range(min(12, n - at), 2, -1) if low[at:at + s] in dictionary), 0)
        covered, at = covered + size, at + (size or 1)
    words, name = before.lower().split(), before.rstrip(" \"'").lower()
    return [n, len(set(string)) / n, -sum(c / n * math.log2(c / n) for c in Counter(string).values()),
            *(kinds.count(k) / n for k in range(4)), sum(c for (a, b), c in moves.items() if a != b) / n,
            sum(a == b for a, b in zip(string, string[1:])) / n, all(c in "0123456789abcdefABCDEF" for c in string),
            covered / n, string.count("/") / n, before[-1:] in ("/", ".", "@"), after[:1] in ("/", ".", "@"),
            name.endswith(("=", ":")), any(w in name[-24:] for w in NAMES), bool(words) and words[-1] in dictionary,
            before[-1:] in ("\"", "'")]


@dataclass
class SecretFilter:
    """A random forest and the dictionary it was trained with."""

    dictionary: frozenset[str]
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, dictionary: frozenset[str], seed: int = 1) -> SecretFilter:
        """Grow each tree on rows drawn with replacement; a leaf holds its share of true secrets."""
        rng, trees = np.random.default_rng(seed), []
        columns = Columns(x, BINS) if len(y) else None
        for _ in range(TREES if len(y) else 0):
            weight = np.bincount(rng.integers(0, len(y), len(y)), minlength=len(y)).astype(float)
            feature, threshold, leaf = columns.grow((y - y.mean()) * weight, weight, DEPTH, 1e-3, 2, rng, TRIED)
            n, true = (np.bincount(leaf, v, minlength=2 ** DEPTH) for v in (weight, weight * y))
            trees.append((feature, threshold, (true + y.mean()) / (n + 1)))
        return cls(dictionary, trees)

    def score(self, findings: list[tuple[int, str, str, str]]) -> np.ndarray:
        """Chance that each finding is a true secret; 1 for all if nothing was learned."""
        if not findings or not self.trees:
            return np.ones(len(findings))
        x = np.array([describe(s, before, after, self.dictionary) for _, s, before, after in findings], np.float32)
        return np.mean([value[leaves_of(x, feature, threshold)] for feature, threshold, value in self.trees], axis=0)


def scan(docs: DataFrame) -> DataFrame:
    """Every candidate of every text: ``doc_id``, ``start``, ``string``, ``before`` and ``after``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(i, *f) for i, text in batch.itertuples(index=False) for f in find_candidates(text)]
            yield pd.DataFrame(found, columns=["doc_id", "start", "string", "before", "after"]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").where("text is not null").mapInPandas(
        run, "doc_id long, start int, string string, before string, after string")


def label_findings(findings: DataFrame) -> DataFrame:
    """Add ``secret`` to the columns of ``scan``: 1 for sure secrets, 0 for sure false alarms, null if in doubt.

    Keys of well-known formats and values assigned to names like "password" are
    secrets; what is called a hash or a commit, and plain numbers, are not.
    """
    return findings.withColumn("secret", F.when(F.col("string").rlike(KEY_FORMAT) | F.col("before").rlike(NAMED), 1)
                               .when(F.col("before").rlike(HASH_NAMED) | F.col("string").rlike(NUMBER), 0))


def learn_filter(findings: DataFrame, docs: DataFrame, rows: int = TRAINING_ROWS) -> SecretFilter:
    """Train on labelled findings: the columns of ``scan`` and ``secret`` (1 for true secrets, 0 for false alarms).

    Findings whose ``secret`` is null are left out, and about ``rows`` of the others
    are used.  The dictionary holds the most frequent words of all documents.  Without labelled findings, the filter lets everything through.
    """
    words = docs.select(
        F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"[a-z]{3,12}"), F.lit(0))).alias("word"))
    top = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect()
    dictionary = frozenset(r["word"] for r in top)
    known = bounded_sample(findings.where("secret is not null"), F.struct("doc_id", "start"), rows)
    known = known.select("doc_id", "start", "string", "before", "after", "secret").orderBy("doc_id", "start").collect()
    x = np.array([describe(r.string, r.before, r.after, dictionary) for r in known], np.float32)
    return SecretFilter.fit(x, np.array([r.secret for r in known], float), dictionary)


def find_secrets(docs: DataFrame, model: SecretFilter, least: float = 0.5) -> DataFrame:
    """Secrets in all texts: ``doc_id``, ``start`` (code points), ``length``, ``secret`` and ``score``.

    Findings that the filter gives a score below ``least`` are left out.  Null
    and empty texts have none; repeated rows are reported alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in text_slices(batch):
                found = [(i, f) for i, text in rows.itertuples(index=False) for f in find_candidates(text)]
                scores = shared.value.score([f for _, f in found])
                out = [(i, f[0], len(f[1]), f[1], s) for (i, f), s in zip(found, scores) if s >= least]
                yield pd.DataFrame(out, columns=["doc_id", "start", "length", "secret", "score"]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").where("text is not null").mapInPandas(
        run, "doc_id long, start int, length int, secret string, score double")
