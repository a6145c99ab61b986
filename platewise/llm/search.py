"""Ranked word search: the best documents for each of a set of searches.

The documents are indexed in blocks; each block keeps, for every term, the
documents that hold it.  A term's highest score in any document bounds what it
can add elsewhere.  For neighbouring terms of a search the lists are intersected
beforehand, and the highest joint score is kept: it is lower than the sum of the
two, since few documents score highest in both.  From these bounds a search
knows which documents can't reach the ranks it has filled, and skips them.
Skipping never changes a result: scores are whole numbers and exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise.llm.common import read_table, stored, text_slices

#: Lower-cases A-Z and turns every other ASCII character but digits into a space.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
#: Searches handled in one pass over the index, and characters in a block of it.
SEARCHES, BLOCK = 1_000, 8_000_000

INDEX = "doc_id binary, length binary, start binary, doc binary, count binary, documents long, terms long"
FOUND = "item_id string, doc_id long, score long"


def terms_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLD).split()


@dataclass
class Block:
    """Postings of a run of documents: those of term ``t`` are ``doc`` and ``count`` from ``start[t]`` on."""

    doc_id: np.ndarray
    length: np.ndarray
    start: np.ndarray
    doc: np.ndarray
    count: np.ndarray

    @staticmethod
    def read(rows: pd.DataFrame) -> Iterator["Block"]:
        for r in rows.itertuples(index=False):
            yield Block(np.frombuffer(r.doc_id, np.int64), np.frombuffer(r.length, np.int64),
                        np.frombuffer(r.start, np.int64), np.frombuffer(r.doc, np.int32),
                        np.frombuffer(r.count, np.int32))


@dataclass
class Corpus:
    """What scores need to know of all documents: how many have terms, the terms in them, and each term's weight."""

    documents: int
    terms: int
    weight: np.ndarray

    def impacts(self, block: Block) -> np.ndarray:
        """What each posting adds to the score of a document."""
        norm = 75 + 25 * block.length * self.documents // self.terms
        tf = block.count.astype(np.int64)
        weight = np.repeat(self.weight, np.diff(block.start))
        return weight * (1_000_000_000 * tf // (1000 * tf + 12 * norm[block.doc]))


@dataclass
class Search:
    """A search: its terms, how often each occurs, and the bounds on what they can add."""

    item_id: str
    term: np.ndarray
    times: np.ndarray
    bound: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    def combine(self, single: np.ndarray, pairs: dict[tuple[int, int], int]) -> None:
        """Fill ``bound``: the most that the first 0, 1, 2, ... terms can add together.

        A pair adds at most its joint maximum, or what one of the two adds alone.  Each further term joins alone or
        as a pair with the one before it, whichever bounds the sum more tightly.
        """
        alone = single[self.term] * self.times
        bound = [0]
        for i in range(len(alone)):
            best = bound[i] + int(alone[i])
            if i:
                joint = pairs.get((int(self.term[i - 1]), int(self.term[i])), 0) * int(max(self.times[i - 1:i + 1]))
                best = min(best, bound[i - 1] + max(joint, int(alone[i - 1]), int(alone[i])))
            bound.append(best)
        self.bound = np.array(bound)

    def run(self, block: Block, impact: np.ndarray, least: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents of the block (fewer, if not all can reach ``least``) and their scores."""
        # Documents that hold only the first terms, up to here, can't reach the score needed.
        skipped = int(np.searchsorted(self.bound, least, side="left")) - 1 if least > 0 else 0
        lists = [slice(block.start[t], block.start[t + 1]) for t in self.term]
        total = np.zeros(len(block.doc_id), np.int64)
        for i in range(skipped, len(lists)):
            total[block.doc[lists[i]]] += impact[lists[i]] * self.times[i]
        docs = np.flatnonzero(total)
        score = total[docs]
        for i in range(skipped - 1, -1, -1):
            open_ = score + self.bound[i + 1] >= least
            docs, score = docs[open_], score[open_]
            if not len(docs):
                break
            holders = block.doc[lists[i]]
            if len(holders):
                at = np.minimum(np.searchsorted(holders, docs), len(holders) - 1)
                score = score + np.where(holders[at] == docs, impact[lists[i]][at] * self.times[i], 0)
        return best_of(block.doc_id[docs], score, k)


def best_of(doc_id: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores with their documents; equal scores by rising id."""
    if len(score) > k:
        open_ = score >= np.partition(score, len(score) - k)[len(score) - k]
        doc_id, score = doc_id[open_], score[open_]
    order = np.lexsort((doc_id, -score))[:k]
    return doc_id[order], score[order]


def index_documents(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """The documents' postings for the terms of ``vocabulary``, in blocks of about ``BLOCK`` characters.

    ``documents`` and ``terms`` count the block's documents that have a term and all their terms, known or not.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def block(ids: list, lengths: list, keys: list) -> pd.DataFrame:
        size = len(shared.value)
        key, count = np.unique(np.concatenate(keys), return_counts=True)
        term, doc = np.divmod(key, len(ids))
        start = np.searchsorted(term, np.arange(size + 1))
        columns = [np.array(ids, np.int64), np.array(lengths, np.int64), start.astype(np.int64),
                   doc.astype(np.int32), count.astype(np.int32)]
        return pd.DataFrame([[*(c.tobytes() for c in columns), int(np.count_nonzero(lengths)), sum(lengths)]],
                            columns=["doc_id", "length", "start", "doc", "count", "documents", "terms"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        ids, lengths, found, chars = [], [], [], 0

        def keys() -> list:
            return [f * len(ids) + i for i, f in enumerate(found)]

        for batch in batches:
            for rows in text_slices(batch):
                for doc_id, text in zip(rows["doc_id"].tolist(), rows["text"]):
                    terms = terms_of(text)
                    ids.append(doc_id)
                    lengths.append(len(terms))
                    found.append(np.array([known[t] for t in terms if t in known], np.int64))
                    chars += len(text or "")
                if chars > BLOCK:
                    yield block(ids, lengths, keys())
                    ids, lengths, found, chars = [], [], [], 0
        if ids:
            yield block(ids, lengths, keys())

    return docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL").mapInPandas(run, INDEX)


def _most(frame: DataFrame, combine, size: int) -> np.ndarray:
    """One value for each number below ``size`` from rows (number, value); 0 where there is none."""
    result = np.zeros(size, np.int64)
    for number, value in frame.groupBy("number").agg(combine("value")).toLocalIterator():
        result[number] = value
    return result


def corpus_counts(index: DataFrame, size: int) -> Corpus:
    """Counts over all documents; ``size`` is the number of terms in the vocabulary."""
    documents, terms = index.agg(F.sum("documents"), F.sum("terms")).first()

    def holders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, np.int64)
        for rows in batches:
            for start in rows["start"]:
                total += np.diff(np.frombuffer(start, np.int64))
        yield pd.DataFrame({"number": np.flatnonzero(total), "value": total[total > 0]})

    found = _most(index.select("start").mapInPandas(holders, "number long, value long"), F.sum, size)
    weight = [math.floor(1000 * math.log((2 * (documents or 0) + 2) / (2 * int(df) + 1))) for df in found]
    return Corpus(documents or 0, terms or 1, np.array(weight, np.int64))


def highest_impacts(index: DataFrame, corpus: Corpus, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The most that each term, and each pair of terms (rows of ``pairs``), adds to any document that holds it."""
    size = len(corpus.weight)
    shared = index.sparkSession.sparkContext.broadcast((corpus, pairs))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        corpus, pairs = shared.value
        most = np.zeros(size + len(pairs), np.int64)
        for rows in batches:
            for block in Block.read(rows):
                impact = corpus.impacts(block)
                held = np.flatnonzero(np.diff(block.start))
                if not len(held):
                    continue
                most[held] = np.maximum(most[held], np.maximum.reduceat(impact, block.start[held]))
                scores, last = np.zeros(len(block.doc_id), np.int64), -1
                for i, (a, b) in enumerate(pairs.tolist(), size):
                    first, second = (slice(block.start[t], block.start[t + 1]) for t in (a, b))
                    if a != last:
                        scores[:] = 0
                        scores[block.doc[first]] = impact[first]
                        last = a
                    other = scores[block.doc[second]]
                    both = other > 0
                    if both.any():
                        most[i] = max(most[i], int((other + impact[second])[both].max()))
        yield pd.DataFrame({"number": np.flatnonzero(most), "value": most[most > 0]})

    most = _most(index.mapInPandas(run, "number long, value long"), F.max, size + len(pairs))
    return most[:size], most[size:]


def _search(docs: DataFrame, items: list, k: int) -> DataFrame:
    """The best ``k`` documents of every partition for each of ``items`` (id and text)."""
    words = {i: terms_of(text) for i, text in items}
    vocabulary = {t: n for n, t in enumerate(sorted(set().union(*words.values())))}
    index = stored(index_documents(docs, vocabulary))
    corpus = corpus_counts(index, len(vocabulary))
    searches = []
    for item_id, terms in words.items():
        term, times = np.unique(np.array([vocabulary[t] for t in terms], np.int64), return_counts=True)
        order = np.lexsort((term, corpus.weight[term] * times))
        searches.append(Search(item_id, term[order], times[order]))
    pairs = np.array(sorted({p for s in searches for p in zip(s.term[:-1].tolist(), s.term[1:].tolist())}),
                     np.int64).reshape(-1, 2)
    single, joint = highest_impacts(index, corpus, pairs)
    together = dict(zip(map(tuple, pairs.tolist()), joint.tolist()))
    for search in searches:
        search.combine(single, together)
    shared = docs.sparkSession.sparkContext.broadcast((corpus, searches))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        corpus, searches = shared.value
        none = np.empty(0, np.int64)
        best = [(none, none)] * len(searches)
        for rows in batches:
            for block in Block.read(rows):
                impact = corpus.impacts(block)
                for i, search in enumerate(searches):
                    doc_id, score = best[i]
                    least = int(score[-1]) if len(score) == k else 1
                    more = search.run(block, impact, least, k)
                    best[i] = best_of(np.r_[doc_id, more[0]], np.r_[score, more[1]], k)
        doc_id, score = (np.concatenate(column) for column in zip(*best))
        yield pd.DataFrame({"item_id": np.repeat([s.item_id for s in searches], [len(b[0]) for b in best]),
                            "doc_id": doc_id, "score": score})

    return index.mapInPandas(run, FOUND)


def search_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents that score highest for the words of each item, best first, equal scores by rising doc_id.

    Returns item_id, rank (from 1), doc_id and score; documents without a common term don't appear.  ``docs`` has
    doc_id and text, ``items`` item_id and text; other columns are ignored.  Null and empty texts have no terms,
    rows without an id are left out, and rows that repeat a doc_id compete each for itself.  Items that repeat an id
    count as one, with the text that sorts last.  No documents or no items give no rows.

    Items are searched for in groups of ``SEARCHES``; the driver holds the texts and terms of one group at a time.
    """
    spark = docs.sparkSession
    items = stored(items.where("item_id IS NOT NULL").groupBy(F.col("item_id").cast("string")).agg(
        F.max("text").alias("text")))
    groups = -(-items.count() // SEARCHES)
    found = spark.createDataFrame([], FOUND)
    for group in range(groups):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).collect()
        if rows:
            found = found.unionByName(_search(docs, rows, k))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.select("item_id", rank.alias("rank"), "doc_id", "score").where(F.col("rank") <= k)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents closest to each benchmark item, to find items that have leaked into the corpus."""
    items = read_table(spark, tables_dir, "benchmark")
    found = search_documents(read_table(spark, tables_dir, "documents"), items)
    return found.withColumn("item_id", F.col("item_id").cast(items.schema["item_id"].dataType))
