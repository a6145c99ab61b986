"""Byte-level BPE encoding and decoding with an existing vocabulary.

Two neighbouring bytes that stand inside no vocabulary token can never end up
in one token, so every such pair is a certain cut.  Texts are split at these
cuts, the fragments are encoded independently, and their tokens are joined.
Many words repeat, so each worker remembers those it has seen several times.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator
from itertools import batched, chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from platewise.llm.common import read_table, text_slices

#: Characters with the Unicode property White_Space.
SPACE = "".join(map(chr, [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F,
                          0x205F, 0x3000]))
#: How byte-level vocabularies of this kind cut text before merging: English
#: contractions, letters, digits and symbols with one leading space, white space.
PIECE = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: No piece runs on from another character into white space, so these runs can be cut on their own.
WORD = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: Words a worker remembers; it starts afresh beyond that.
REMEMBERED = 300_000
#: New words that are encoded side by side.
LEARNED_AT_ONCE = 10_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class ByteBPE:
    """Encoder and decoder for a ``tokenizers`` JSON file of a byte-level BPE.

    Tokens are packed as little-endian unsigned 32-bit integers.
    """

    def __init__(self, spec: str):
        self.spec = spec
        data = json.loads(spec)
        ids, added = data["model"]["vocab"], {t["content"]: t["id"] for t in data["added_tokens"]}
        chars = byte_characters()
        as_byte = {c: b for b, c in enumerate(chars)}
        content = {i: bytes(map(as_byte.__getitem__, t)) for t, i in ids.items() if t not in added}
        content |= {i: t.encode() for t, i in added.items()}
        self.first = np.array([ids[c] for c in chars])
        pairs = [m if isinstance(m, list) else m.split(" ") for m in data["model"]["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs])
        self.rank = np.argsort(keys)
        self.pair, self.none = keys[self.rank], len(pairs)
        self.merged = np.array([ids[a + b] for a, b in pairs])
        self.added = {t: np.uint32(i).astype("<u4").tobytes() for t, i in added.items()}
        self.split_added = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")")
        self.inside = np.zeros((256, 256), bool)
        for token in content.values():
            part = np.frombuffer(token, np.uint8)
            self.inside[part[:-1], part[1:]] = True
        table = [content.get(i, b"") for i in range(max(content) + 1)]
        self.length = np.array([len(t) for t in table], np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.flat = np.frombuffer(b"".join(table), np.uint8)
        self.words: dict[str, bytes] = {}

    def __reduce__(self):
        return ByteBPE, (self.spec,)

    def _ranks(self, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How early the merge of the tokens at ``at`` and ``at + 1`` was learned."""
        pair = ids[at] << 32 | ids[at + 1]
        i = np.minimum(np.searchsorted(self.pair, pair), self.none - 1)
        return np.where(self.pair[i] == pair, self.rank[i], self.none)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all pieces in order, and how many each piece has.

        The pieces are cut into fragments at byte pairs that no token holds.
        Then all fragments merge side by side: in each step, every fragment
        merges the pair learned earliest, wherever it stands.
        """
        size = np.array([len(p) for p in pieces])
        raw = np.frombuffer(b"".join(pieces), np.uint8)
        owner = np.repeat(np.arange(len(pieces)), size)
        cut = np.r_[True, ~self.inside[raw[:-1], raw[1:]] | (owner[1:] != owner[:-1])]
        fragment, place, ids = np.cumsum(cut), np.arange(len(raw)), self.first[raw]
        done = []
        rank = np.full(len(ids), self.none)
        inner = np.flatnonzero(~cut) - 1
        rank[inner] = self._ranks(ids, inner)
        while len(ids):
            start = np.flatnonzero(np.r_[True, fragment[1:] != fragment[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, start), np.diff(np.r_[start, len(ids)]))
            active = lowest < self.none
            done.append((place[~active], ids[~active]))
            ids, fragment, place, rank, lowest = (x[active] for x in (ids, fragment, place, rank, lowest))
            at = np.flatnonzero(rank == lowest)
            if not len(at):
                break
            run = np.maximum.accumulate(np.where(np.r_[True, np.diff(at) != 1], np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            ids[at] = self.merged[rank[at]]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))
            ids, fragment, place, rank = ids[keep], fragment[keep], place[keep], rank[keep]
            near = np.union1d(at, at[at > 0] - 1)
            last = (near == len(ids) - 1) | (fragment[near] != fragment[np.minimum(near + 1, len(ids) - 1)])
            rank[near[last]] = self.none
            rank[near[~last]] = self._ranks(ids, near[~last])
        place = np.concatenate([p for p, _ in done])
        order = np.argsort(place)
        return np.concatenate([i for _, i in done])[order], np.bincount(owner[place], minlength=len(pieces))

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        """Packed tokens of each word."""
        cut = [[w] if w[0] == " " and w[1:].isalpha() else PIECE.findall(w) for w in words]
        ids, counts = self.encode_pieces([p.encode("utf-8", "surrogatepass") for pieces in cut for p in pieces])
        ends = np.cumsum(counts)[np.cumsum([len(pieces) for pieces in cut]) - 1] * 4
        packed = ids.astype("<u4").tobytes()
        return {w: packed[a:b] for w, a, b in zip(words, [0, *ends.tolist()], ends.tolist())}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Packed tokens of each text; special tokens written out in it are recognised."""
        parts = [self.split_added.split(t or "") if self.added else [t or ""] for t in texts]
        words = [[[p] if p in self.added else WORD.findall(p) for p in text] for text in parts]
        met = Counter(chain.from_iterable(w for text in words for w in text))
        new = met.keys() - self.words.keys() - self.added.keys()
        if len(self.words) + len(new) > REMEMBERED:
            self.words = {}
            new = met.keys() - self.added.keys()
        for words_at_once in batched(new, LEARNED_AT_ONCE):
            self.words |= self._learn(list(words_at_once))
        self.words |= self.added
        known = self.words
        tokens = [b"".join(map(known.__getitem__, chain.from_iterable(text))) for text in words]
        # Most words that occur once here never come again; keeping them would fill the memory for nothing.
        for word in new:
            if met[word] == 1:
                del known[word]
        return tokens

    def decode(self, tokens: bytes) -> str:
        """Text of packed tokens; bytes that are no UTF-8 become replacement characters."""
        ids = np.frombuffer(tokens, "<u4")
        n = self.length[ids]
        at = np.arange(n.sum()) + np.repeat(self.start[ids] - (np.cumsum(n) - n), n)
        return self.flat[at].tobytes().decode("utf-8", "replace")


def load_vocabulary(path: str | None = None) -> ByteBPE:
    """Read a vocabulary file; by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return ByteBPE(f.read())


def encode_documents(docs: DataFrame, model: ByteBPE, tokens: str = "tokens") -> DataFrame:
    """``docs`` with a binary column of packed tokens (little-endian unsigned 32-bit).

    Null and empty texts have no tokens (an empty value, not null).  All rows
    and columns stay; a column already named like ``tokens`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = shared.value
        for texts in batches:
            for rows in text_slices(texts.to_frame("text")):
                yield pd.Series(bpe.encode(rows["text"]), dtype=object)

    return docs.withColumn(tokens, encode("text"))


def round_trip(docs: DataFrame, model: ByteBPE) -> DataFrame:
    """``doc_id``, packed ``tokens`` and the text ``decoded`` from them, for every row.

    Null texts count as empty.  Repeated rows stay; no rows give no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = StructType().add("doc_id", LongType()).add("tokens", BinaryType()).add("decoded", "string")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = shared.value
        for batch in batches:
            for rows in text_slices(batch):
                tokens = bpe.encode(rows["text"])
                yield pd.DataFrame(
                    {"doc_id": rows["doc_id"].array, "tokens": tokens, "decoded": [bpe.decode(t) for t in tokens]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, schema)


def token_digests(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and SHA-256 of the tokens and of the decoded text, for every document."""
    coded = round_trip(read_table(spark, tables_dir, "documents"), load_vocabulary(vocabulary))
    return coded.select(
        "doc_id", F.expr("octet_length(tokens) div 4").alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
