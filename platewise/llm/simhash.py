"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's fingerprint has 64 bits; similar texts differ in few of them.
Two fingerprints within ``max_distance`` bits agree on most blocks of their
bits, so each distinct fingerprint is sent to one shard per choice of agreeing
blocks and searched for there only.  A shard is a BK-tree: the children of a
node are keyed by their Hamming distance to it, and a search follows only the
edges that the triangle inequality leaves within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from platewise.llm.common import read_table, stored, whole_groups
from platewise.llm.components import connected_components

BITS = 64
HASH_SEED = 42
#: Numbers of equal blocks the bits are cut into.  A shard that would hold more
#: than MAX_SHARD fingerprints is re-dealt with the next, finer cut; the last
#: leaves at most 12 free bits, that is 4,096 distinct fingerprints a shard.
BLOCKS = (5, 8, 16)
MAX_SHARD = 4096
#: Rows of shards handled at once, and (fingerprint, node) pairs visited at once.
ROWS_AT_ONCE = 200_000
PAIRS_AT_ONCE = 2_000_000

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_OFFSET = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    A text shorter than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles, n = [b" ".join(words)], 1
    else:
        n = len(words) - shingle_words + 1
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8", count=n)
    by_byte = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSET).ravel(), minlength=2048)
    ones = by_byte.reshape(8, 256) @ _BYTE_BITS
    return int(np.packbits((2 * ones > n).ravel(), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.array([fingerprint(t, shingle_words) for t in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": bits.view(np.int64)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, fingerprint long")


def _block_masks(blocks: int, max_distance: int) -> list[int]:
    """Masks of the bit blocks that can agree when ``max_distance`` bits differ."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    masks = (sum(c) for c in combinations(parts, blocks - max_distance))
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _ranges(lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For half-open ranges: the owner of each element, and the elements."""
    n = hi - lo
    owner = np.repeat(np.arange(len(lo)), n)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n) + lo[owner]


class BKForest:
    """BK-trees of many shards in flat arrays, built and searched level by level.

    ``shard`` must be sorted.  Child edges are kept as sorted keys
    ``node * 65 + distance``, so the edges within a range of distances are one slice.
    """

    def __init__(self, shard: np.ndarray, bits: np.ndarray):
        self.bits = bits
        first = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]])
        self.size = np.diff(np.r_[first, len(shard)])
        self.root = np.repeat(first, self.size)
        waiting = np.setdiff1d(np.arange(len(shard)), first, assume_unique=True)
        node, keys, children = self.root[waiting], [], []
        while len(waiting):
            edge = node * (BITS + 1) + np.bitwise_count(bits[waiting] ^ bits[node])
            key, at, which = np.unique(edge, return_index=True, return_inverse=True)
            child = waiting[at]
            keys.append(key)
            children.append(child)
            rest = np.ones(len(waiting), bool)
            rest[at] = False
            node, waiting = child[which[rest]], waiting[rest]
        keys = np.concatenate(keys or [np.empty(0, np.int64)])
        order = np.argsort(keys)
        self.edge, self.child = keys[order], np.concatenate(children or [np.empty(0, np.int64)])[order]

    def within(self, items: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (item, node) of one shard that differ in at most ``radius`` bits."""
        found, item, node = [], items, self.root[items]
        while len(item):
            d = np.bitwise_count(self.bits[item] ^ self.bits[node]).astype(np.int64)
            hit = d <= radius
            found.append((item[hit], node[hit]))
            lo = np.searchsorted(self.edge, node * (BITS + 1) + np.maximum(d - radius, 0))
            hi = np.searchsorted(self.edge, node * (BITS + 1) + np.minimum(d + radius, BITS), side="right")
            owner, at = _ranges(lo, hi)
            item, node = item[owner], self.child[at]
        return np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found])


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Lower labels until the ends of every link share the smallest."""
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def link_shards(shard: np.ndarray, bits: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Star links (member, smallest member) joining what is linked inside each shard."""
    order = np.lexsort((bits, shard))
    shard, bits = shard[order], bits[order]
    forest = BKForest(shard, bits)
    label = np.arange(len(bits))
    work = np.cumsum(np.repeat(forest.size, forest.size))
    for items in np.split(label, np.searchsorted(work, np.arange(PAIRS_AT_ONCE, work[-1], PAIRS_AT_ONCE))):
        if len(items):
            label = _join(label, *forest.within(items, max_distance))
    linked = label != np.arange(len(bits))
    return bits[linked], bits[label[linked]]


def fingerprint_links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_distance`` bits.

    Not every close pair is listed, but the ends of every close pair are connected.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in whole_groups(batches, "shard", ROWS_AT_ONCE):
            a, b = link_shards(part["shard"].to_numpy(), part["fingerprint"].to_numpy().view(np.uint64), max_distance)
            yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    links, waiting = [], distinct.select("fingerprint")
    for blocks in (b for b in BLOCKS if b > max_distance):
        masks = F.array(*[F.lit(m).cast("long") for m in _block_masks(blocks, max_distance)])
        dealt = waiting.withColumn("mask", F.explode(masks)).select(
            "fingerprint", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("shard"))
        if blocks == BLOCKS[-1]:
            links.append((dealt, None))
            break
        full = stored(dealt.groupBy("shard").count().where(F.col("count") > MAX_SHARD).select("shard"))
        links.append((dealt, full))
        waiting = stored(dealt.join(full, "shard", "left_semi").select("fingerprint").distinct())
        if waiting.isEmpty():
            break
    out = None
    for dealt, full in links:
        fitting = dealt if full is None else dealt.join(full, "shard", "left_anti")
        found = fitting.repartition("shard").sortWithinPartitions("shard").mapInPandas(run, "a long, b long")
        out = found if out is None else out.union(found)
    return out.distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_distance`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 lower-case
    hex digits) and ``component_id``, the smallest ``doc_id`` of the group.
    Null, empty and white-space texts have fingerprint 0 and so form one group
    with each other.  Repeated rows and repeated ids stay as they are; a null
    id never names a group that has another id.  No rows give no rows.
    """
    if not 0 <= max_distance < BLOCKS[0]:
        raise ValueError(f"max_distance must be from 0 to {BLOCKS[0] - 1}")
    marked = stored(fingerprints(docs, shingle_words))
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(fingerprint_links(distinct, max_distance))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = stored(rooted.join(names, "root").select("fingerprint", "component_id"))
    return marked.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest ``doc_id``.

    If ids are null or repeated, the first row of each group stays instead.
    """
    rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if rows > ids:
        numbered = stored(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("doc_id"),
                                      "text"))
        groups = near_duplicates(numbered, shingle_words, max_distance)
        first = groups.where("doc_id = component_id").select("doc_id")
        return numbered.join(first, "doc_id", "left_semi").select("row.*")
    groups = near_duplicates(docs, shingle_words, max_distance)
    dropped = stored(groups.where("doc_id <> component_id").select(F.col("doc_id").alias("dropped_id")).distinct())
    return docs.join(dropped, docs["doc_id"].cast("long") == dropped["dropped_id"], "left_anti")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, three bits."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, max_distance=3)
