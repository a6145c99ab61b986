"""Packing of documents into sequences of a fixed number of tokens.

Documents stand one after another, each ended by a token of its own, and this
stream is cut into windows.  Cuts fall between documents or between sentences
(and, where a sentence is very long, inside it).  Among all ways to cut,
dynamic programming finds the one with the lowest sum of padding and penalties
for divided documents.  The best start of a window is the first of a monotone
queue, so the time grows with the number of possible cuts, not with its square.
"""

from __future__ import annotations

import json
import os
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.bpe import ByteBPE, PIECE, byte_characters
from platewise.llm.common import read_table, text_slices

#: Tokens in a sequence.
WINDOW = 1024
#: What dividing a document costs, counted in padding tokens: after a sentence, and inside a long one.
SENTENCE_PENALTY, INSIDE_PENALTY = 8, 16
#: A sentence of more tokens than this may be cut inside, after every so many tokens.
LONG_SENTENCE, STEP = 128, 16
#: Token that ends each document.
END = 0

PIECES = "doc_id string, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"


class Encoder:
    """Tokens of a byte-level BPE vocabulary (a ``tokenizers`` JSON file), and which of them can end a sentence."""

    def __init__(self, spec: str):
        self.spec = spec
        data = json.loads(spec)
        as_byte = {c: b for b, c in enumerate(byte_characters())}
        added = {t["content"]: t["id"] for t in data["added_tokens"]}
        ranks = {bytes(map(as_byte.__getitem__, t)): i for t, i in data["model"]["vocab"].items() if t not in added}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=PIECE.pattern, mergeable_ranks=ranks,
                                          special_tokens=added)
        self.slow: ByteBPE | None = None
        self.stops, self.breaks, self.spaced = (np.zeros(max([*ranks.values(), *added.values()]) + 1, bool)
                                                for _ in range(3))
        for token, i in ranks.items():
            self.stops[i] = token.endswith((b".", b"!", b"?"))
            self.breaks[i] = b"\n" in token or token.endswith(("。".encode(), "！".encode(), "？".encode()))
            self.spaced[i] = token[:1].isspace()

    def __reduce__(self):
        return Encoder, (self.spec,)

    def encode(self, text: str | None) -> np.ndarray:
        """Tokens of a text (null: none); special tokens written out in it are recognised."""
        try:
            return self.encoding.encode_to_numpy(text or "", allowed_special="all")
        except ValueError:
            # The fast encoder gives up on very long runs of white space.
            self.slow = self.slow or ByteBPE(self.spec)
            return np.frombuffer(self.slow.encode([text])[0], "<u4")

    def sentence_ends(self, ids: np.ndarray) -> np.ndarray:
        """Places between two tokens where a sentence ends."""
        return np.flatnonzero(self.breaks[ids[:-1]] | self.stops[ids[:-1]] & self.spaced[ids[1:]]) + 1


def possible_cuts(ends: np.ndarray, sentences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places where the stream may be cut, from 0, and the penalty of each.

    ``ends`` are the places after documents, ``sentences`` those after sentences.
    """
    places = np.union1d(np.r_[0, ends], sentences)
    gaps = np.diff(places)
    long = np.flatnonzero(gaps > LONG_SENTENCE)
    inside = [np.arange(places[i] + STEP, places[i + 1], STEP) for i in long]
    penalties = np.full(len(places), SENTENCE_PENALTY)
    penalties[np.searchsorted(places, np.r_[0, ends])] = 0
    if inside:
        extra = np.concatenate(inside)
        places, penalties = np.r_[places, extra], np.r_[penalties, np.full(len(extra), INSIDE_PENALTY)]
        order = np.argsort(places, kind="stable")
        places, penalties = places[order], penalties[order]
    return places, penalties


def best_windows(places: np.ndarray, penalties: np.ndarray, window: int = WINDOW, last: bool = True) -> list[int]:
    """The cuts, by index into ``places``, that cost least in padding and penalties.

    Windows are padded up to ``window`` unless their length is a power of two.  Places start with 0 and lie at most
    ``window`` apart.  Without ``last`` the stream goes on, so the tokens after the final cut are left for later.
    """
    n, total = len(places), int(places[-1])
    index = np.full(total + 1, -1)
    index[places] = np.arange(n)
    exact: list[list[int]] = [[] for _ in range(n)]
    size = 1
    while size < window:
        to = np.flatnonzero(places >= size)
        before = index[places[to] - size]
        for j, i in zip(to[before >= 0].tolist(), before[before >= 0].tolist()):
            exact[j].append(i)
        size *= 2
    at, cost, came = places.tolist(), [0] * n, [0] * n
    penalty = penalties.tolist()
    # Cuts that may start a padded window, the cheapest (cost plus place) first.
    queue = deque([(0, 0, 0)])
    for j in range(1, n):
        here = at[j]
        while queue[0][1] < here - window:
            queue.popleft()
        value, _, start = queue[0]
        best = value + window - here
        for i in exact[j]:
            if cost[i] < best:
                best, start = cost[i], i
        cost[j] = best = best + penalty[j]
        came[j] = start
        value = best + here
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, here, j))
    j = n - 1
    cuts = [j]
    if not last:
        first = int(np.searchsorted(places, total - window))
        j = min(range(first, n), key=lambda i: (cost[i], i))
        cuts = [j]
    while j:
        j = came[j]
        cuts.append(j)
    return cuts[::-1]


@dataclass
class Stream:
    """Documents, or what is left of the first, one after another; ``start`` counts the tokens already packed."""

    doc_id: list
    start: list[int]
    ids: list[np.ndarray]

    def pack(self, encoder: Encoder, first_sequence: int, last: bool) -> tuple[pd.DataFrame, int, "Stream"]:
        """Pieces of all full windows, the number of sequences so far, and the documents left for later."""
        lengths = np.array([len(i) for i in self.ids])
        tokens, ends = np.concatenate(self.ids), np.cumsum(lengths)
        sentences = encoder.sentence_ends(tokens)
        places, penalties = possible_cuts(ends, sentences)
        cuts = places[best_windows(places, penalties, last=last)]
        done = int(cuts[-1])
        bounds = np.union1d(cuts, ends[ends < done])
        begin, length = bounds[:-1], np.diff(bounds)
        doc = np.searchsorted(ends, begin, side="right")
        sequence = np.searchsorted(cuts, begin, side="right") - 1
        start = np.array(self.start)
        inside = begin - (ends - lengths)[doc] + start[doc]
        packed = tokens.astype("<u4").tobytes()
        pieces = pd.DataFrame({
            "doc_id": pd.Series(self.doc_id, dtype=object).iloc[doc].array, "start": inside, "length": length,
            "tokens": [packed[4 * a:4 * b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())],
            "doc_tokens": (lengths + start)[doc], "sequence_id": first_sequence + sequence,
            "offset": begin - cuts[sequence]})
        left = int(np.searchsorted(ends, done, side="right"))
        rest = Stream(self.doc_id[left:], self.start[left:], self.ids[left:])
        if rest.ids:
            cut = done - int(ends[left] - lengths[left])
            rest.start[0] += cut
            rest.ids[0] = rest.ids[0][cut:]
        return pieces, first_sequence + len(cuts) - 1, rest


def pack_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most ``WINDOW`` tokens; one row for each piece of a document.

    ``tokens`` are packed as little-endian unsigned 32-bit integers, ``start`` and ``offset`` say where they stand in
    the document and in the sequence, ``doc_tokens`` counts the document's tokens with its end.  Documents keep the
    order of their rows.  Null and empty texts consist of their end alone, repeated rows are packed again, a null
    doc_id stays null, and no rows give no rows.  Other columns are ignored.

    Each partition is packed for itself, about a million characters at a time; the window open at the end of a
    part is closed in the next.  ``vocabulary`` defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(Encoder(f.read()))
    end = np.array([END], np.uint32)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, sequence, stream = shared.value, TaskContext.get().partitionId() << 33, Stream([], [], [])
        for batch in batches:
            for rows in text_slices(batch):
                stream.doc_id += rows["doc_id"].tolist()
                stream.start += [0] * len(rows)
                stream.ids += [np.r_[encoder.encode(t), end] for t in rows["text"]]
                pieces, sequence, stream = stream.pack(encoder, sequence, last=False)
                yield pieces
        if stream.ids:
            yield stream.pack(encoder, sequence, last=True)[0]

    pieces = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(run, PIECES)
    return pieces.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def packed_documents(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Where each piece of each document stands, with a checksum of its tokens."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), vocabulary)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
