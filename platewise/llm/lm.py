"""Score texts with a language model learned from the corpus itself.

Words are lower-cased and spelled in subwords of a public byte-level BPE
vocabulary.  A causal self-attention model gives the probability of each
spelling in its context; it is mixed with the word's frequency in the whole
training corpus, so that both a familiar word and a plausible new one score well.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from platewise.llm.attention import GROUP, Adam, AttentionModel
from platewise.llm.bpe import ByteBPE, load_vocabulary
from platewise.llm.common import bounded_sample, fold, read_table, stored, text_slices

#: Merges of the public vocabulary that are applied; few subwords keep the output layer small.
MERGES = 256
#: Excerpts that give the weights their starting values at most, and words in each.
EXCERPTS, EXCERPT_WORDS = 4_000, 250
#: Pieces that weights are cut into to be averaged.
PIECES = 256
#: Words whose counts every worker knows; the counts of all others are joined.
COMMON_WORDS = 100_000
#: Part of a word's probability that comes from its frequency.
FREQUENCY_PART = 0.1
#: Words a worker remembers beside the common ones; words counted before a worker hands on its counts.
REMEMBERED, COUNTED = 600_000, 500_000
#: Bytes of the longest words that the fast encoder spells, as its time can grow with the square of the length.
FAST_BYTES = 200
#: Stands for the end of a text, which no word can equal.
END = b""


def words_of(text: str | None) -> list[bytes]:
    """Words of a text (runs of anything but ASCII white space, A-Z lower-cased) and the end."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def word_hash(word: bytes) -> int:
    return xxh64_intdigest(word, 42)


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (binary) and ``n``, how often it occurs in all texts; the empty word counts the texts."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(words_of(text))
                if len(counts) > COUNTED:
                    yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                    counts = Counter()
        yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    return docs.select("text").mapInPandas(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def small_vocabulary(vocabulary: ByteBPE, merges: int = MERGES) -> ByteBPE:
    """The same vocabulary with its first merges only."""
    spec = json.loads(vocabulary.spec)
    spec["model"]["merges"] = spec["model"]["merges"][:merges]
    return ByteBPE(json.dumps(spec))


def word_chances(subwords: np.ndarray, begins: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Natural logarithm of each word's probability, given that a word begins where it does.

    ``subwords`` and ``begins`` are what ``AttentionModel.score`` returns, ``first`` is
    the place of each word's first subword, and ``last`` lists the words that end a text.
    A word counts with its end: otherwise "the" would also get what belongs to "then".
    """
    ended = np.r_[begins[first[1:]], 0.0]
    ended[last] = 0
    return np.add.reduceat(subwords.astype(float), first) - begins[first] + ended


class Speller:
    """Numbers words and knows each one's subwords, hash and training count (-1 if not known here)."""

    def __init__(self, bpe: ByteBPE, common: dict[bytes, int]):
        self.bpe, self.common = bpe, common
        used = np.unique(np.r_[bpe.first, bpe.merged])
        begins = bpe.flat[bpe.start[used]] == ord(" ")
        self.starters = -(-np.count_nonzero(~begins) // GROUP) * GROUP
        self.code = np.zeros(used.max() + 1, np.int64)
        self.code[used[~begins]] = np.arange(np.count_nonzero(~begins))
        self.code[used[begins]] = self.starters + np.arange(np.count_nonzero(begins))
        self.size = self.starters + np.count_nonzero(begins) + 1
        self.vocabulary_ids = np.r_[bpe.first, bpe.merged]
        tokens = [bytes([i]) for i in range(256)] + [
            bpe.flat[bpe.start[i]:bpe.start[i] + bpe.length[i]].tobytes() for i in bpe.merged]
        self.fast = tiktoken.Encoding("words", pat_str=" [^ ]*", special_tokens={},
                                      mergeable_ranks={t: i for i, t in enumerate(tokens)})
        self._start()

    def __reduce__(self):
        return Speller, (self.bpe, self.common)

    def _start(self) -> None:
        self.index: dict[bytes, int] = {}
        self.ids, self.start = np.empty(0, np.int64), np.zeros(1, np.int64)
        self.count, self.hash = np.empty(0, np.int64), np.empty(0, np.uint64)

    def subwords(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Vocabulary ids of words one after another, each with a space before it, and how many each has."""
        spaced = [b" " + w for w in words]
        if max(map(len, spaced)) <= FAST_BYTES:
            try:
                ids = self.vocabulary_ids[self.fast.encode_to_numpy(b"".join(spaced).decode())]
            except UnicodeDecodeError:  # half a surrogate pair
                return self.bpe.encode_pieces(spaced)
            first = np.flatnonzero(self.bpe.flat[self.bpe.start[ids]] == ord(" "))
            return ids, np.diff(first, append=len(ids))
        return self.bpe.encode_pieces(spaced)

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """Number of each word; words not met before are spelled together."""
        new = list(set(words) - self.index.keys())
        if len(self.index) + len(new) > REMEMBERED + len(self.common):
            self._start()
            new = list(set(words))
        if new:
            new.sort(key=len)
            short = bisect_left(new, FAST_BYTES, key=len)
            ids, n = map(np.concatenate, zip(*(self.subwords(part) for part in (new[:short], new[short:]) if part)))
            codes = self.code[ids]
            if END in new:
                end = new.index(END)
                codes[n[:end].sum()] = self.size - 1
            self.index |= zip(new, range(len(self.index), len(self.index) + len(new)))
            self.ids = np.r_[self.ids, codes]
            self.start = np.r_[self.start, self.start[-1] + np.cumsum(n)]
            self.count = np.r_[self.count, [self.common.get(w, -1) for w in new]]
            self.hash = np.r_[self.hash, np.fromiter(map(word_hash, new), np.uint64, len(new))]
        return np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))

    def spell(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Subwords of the numbered words one after another, and how many each has."""
        n = self.start[numbers + 1] - self.start[numbers]
        return self.ids[np.arange(n.sum()) + np.repeat(self.start[numbers] - (np.cumsum(n) - n), n)], n


def first_model(docs: DataFrame, speller: Speller) -> AttentionModel:
    """Common starting values for ``learn_model``, from about ``EXCERPTS`` excerpts taken from all over the corpus."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cut = [b" ".join(words[i:i + EXCERPT_WORDS]) for words in map(words_of, batch["text"])
                   for i in range(0, len(words), EXCERPT_WORDS)]
            yield pd.DataFrame({"excerpt": cut})

    sample = bounded_sample(docs.select("doc_id", "text"), F.col("doc_id"), EXCERPTS)
    excerpts = stored(sample.select("text").mapInPandas(run, "excerpt binary"))
    rows = bounded_sample(excerpts, F.col("excerpt"), EXCERPTS).collect()
    texts = [[*bytes(r.excerpt).split(), END] for r in sorted(rows, key=lambda r: bytes(r.excerpt))]
    model = AttentionModel.new(speller.size, speller.starters)
    if texts:
        ids, n = speller.spell(speller.numbers([w for words in texts for w in words]))
        ends = np.cumsum([len(words) for words in texts])
        total = np.r_[0, np.cumsum(n)]
        model.train(ids, total[ends] - total[np.r_[0, ends[:-1]]])
    return model


def learn_model(docs: DataFrame, speller: Speller) -> AttentionModel:
    """Learn from every text of ``docs``.

    Copies can only be averaged if they start alike, so all start from the first model.  Each partition
    goes on training all weights of its copy on all its texts, and the copies are averaged by the number of
    subwords they saw.  The weights therefore depend a little on how the rows are dealt over partitions.
    """
    model = first_model(docs, speller)
    shared = docs.sparkSession.sparkContext.broadcast((speller, model))

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        speller, start = shared.value
        own = AttentionModel(start.size, start.starters, {k: v.copy() for k, v in start.w.items()})
        adam, seen = Adam(own.w), 0
        for batch in batches:
            for rows in text_slices(batch, chars=2_000_000):
                texts = [words_of(t) for t in rows["text"]]
                ids, n = speller.spell(speller.numbers([w for t in texts for w in t]))
                edge, ends = np.r_[0, np.cumsum(n)], np.cumsum([len(t) for t in texts])
                own.train_further(ids, np.diff(edge[np.r_[0, ends]]), adam)
                seen += len(ids)
        if seen:
            pieces = np.array_split(np.concatenate([v.ravel() for v in own.w.values()]), PIECES)
            yield pd.DataFrame({"piece": range(PIECES), "seen": seen, "weights": [p.tobytes() for p in pieces]})

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, seen, weights in batch.itertuples(index=False):
                sums[piece] = sums.get(piece, 0) + seen * np.r_[1.0, np.frombuffer(weights, np.float32).astype(float)]
        yield pd.DataFrame({"piece": list(sums), "weights": [s.tobytes() for s in sums.values()]})

    copies = docs.select("text").mapInPandas(learn, "piece int, seen long, weights binary")
    sums = copies.repartition("piece").mapInPandas(add_up, "piece int, weights binary").collect()
    if sums:
        sums = [np.frombuffer(r.weights) for r in sorted(sums, key=lambda r: r.piece)]
        flat = np.concatenate([s[1:] / s[0] for s in sums]).astype(np.float32)
        edges = np.cumsum([v.size for v in model.w.values()])[:-1]
        model.w = {k: part.reshape(v.shape) for (k, v), part in zip(model.w.items(), np.split(flat, edges))}
    return model


def common_words(counts: DataFrame, most: int = COMMON_WORDS) -> dict[bytes, int]:
    """Counts of the most frequent words: all that occur more often than some number, at most ``most``."""
    below, kept = 0, 0
    for n, words in sorted(counts.groupBy("n").count().collect(), reverse=True):
        if kept + words > most:
            below = n
            break
        kept += words
    return {bytes(r.word): r.n for r in counts.where(F.col("n") > below).collect()}


def score_texts(docs: DataFrame, training: Column, vocabulary: ByteBPE) -> DataFrame:
    """Score every text by a model learned from the rows for which ``training`` holds.

    Returns for each row ``doc_id``, ``n_tokens`` (words and one end),
    ``n_known`` (those that occur in the training texts), ``train_tokens``,
    ``base_score`` and ``score``: the log10 probability of the text by smoothed word
    frequencies alone and by the model.  A null text counts as empty, that is
    as an end only.  Without training texts, the model is an untrained one.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(training, F.lit(False)).alias("learn"))
    counts = stored(count_words(docs.where("learn")))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    speller = Speller(small_vocabulary(vocabulary), common_words(counts))
    shared = docs.sparkSession.sparkContext.broadcast((speller, learn_model(docs.where("learn"), speller)))
    room = np.log10(total + 0.5 * (distinct + 1))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        speller, model = shared.value
        for batch in batches:
            for rows in text_slices(batch, chars=2_000_000):
                texts = [words_of(t) for t in rows["text"]]
                ends = np.cumsum([len(t) for t in texts])
                starts = np.r_[0, ends[:-1]]
                words = speller.numbers([w for t in texts for w in t])
                ids, n = speller.spell(words)
                edge = np.r_[0, np.cumsum(n)]
                spelled = word_chances(*model.score(ids, edge[ends] - edge[starts]), edge[:-1], ends - 1)
                count = speller.count[words]
                known = np.maximum(count, 0)
                spelled = (1 - FREQUENCY_PART) * np.exp(spelled)
                chance = np.log10(np.maximum(spelled + FREQUENCY_PART * known / max(total, 1), 1e-300))
                base, chance = np.where(count >= 0, [np.log10(known + 0.5) - room, chance], 0)
                others = np.flatnonzero(count < 0)
                edges = np.searchsorted(others, ends[:-1])
                rare = np.split(speller.hash[words[others]].view(np.int64), edges)
                yield pd.DataFrame({
                    "doc_id": rows["doc_id"].array, "n_tokens": ends - starts,
                    "n_known": np.add.reduceat((count > 0).astype(np.int64), starts),
                    "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(chance, starts),
                    "rare": rare, "spelled": np.split(spelled[others], edges)})

    scored = stored(docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<long>, "
        "spelled array<double>").withColumn("row", F.monotonically_increasing_id()))
    n = F.coalesce("n", F.lit(0))
    chance = F.col("spelled") + FREQUENCY_PART * n / max(total, 1)
    others = scored.select("row", F.inline(F.arrays_zip("rare", "spelled")).alias("hash", "spelled")).join(
        counts.select(F.xxhash64("word").alias("hash"), "n"), "hash", "left").groupBy("row").agg(
        F.sum(F.log10(n + 0.5) - F.lit(float(room))).alias("more"), F.count("n").alias("found"),
        F.sum(F.log10(F.greatest(chance, F.lit(1e-300)))).alias("more_score"))
    return scored.join(others, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Score all documents with a model learned from four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score_texts(docs, fold(F.col("doc_id")) != 1, load_vocabulary(vocabulary))
    held_out = F.coalesce(fold(F.col("doc_id")) == 1, F.lit(False)).alias("held_out")
    return scored.select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")
