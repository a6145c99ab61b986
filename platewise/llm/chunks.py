"""Document fingerprints from content-defined chunks.

A rolling gear hash over the last 32 bytes decides where a text is cut, so an
insertion or deletion moves the cuts around it and leaves all others in place.
A fingerprint is the set of the chunks' digests; the share of text that two
documents have in common is read off their fingerprints alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from platewise.llm.common import read_table, text_slices

#: Chunk sizes in bytes.  A cut needs STRICT leading zero bits of the hash up
#: to the normal size and only LOOSE ones beyond it, which keeps sizes close to normal.
SMALLEST, NORMAL, LARGEST = 8, 32, 128
STRICT, LOOSE = 6, 4
GEAR = np.random.default_rng(32).integers(0, 1 << 32, 256, dtype=np.uint32)


def gear_hash(data: np.ndarray) -> np.ndarray:
    """Gear hash at every byte: the hash before, doubled, plus the byte's value."""
    h = GEAR[data]
    for step in (1, 2, 4, 8, 16):
        h[step:] = h[step:] + (h[:-step] << np.uint32(step))
    return h


def chunk_ends(data: bytes) -> list[int]:
    """Where each chunk of ``data`` ends; the last chunk may be shorter."""
    h = gear_hash(np.frombuffer(data, np.uint8))
    loose = np.flatnonzero(h < 1 << (32 - LOOSE)) + 1
    strict = (h[loose - 1] < 1 << (32 - STRICT)).tolist()
    ends, start = [], 0
    for end, sure in zip(loose.tolist(), strict):
        while end - start > LARGEST:
            start += LARGEST
            ends.append(start)
        if end - start >= (SMALLEST if sure else NORMAL):
            start = end
            ends.append(start)
    ends.extend(range(start + LARGEST, len(data), LARGEST))
    if not ends or ends[-1] < len(data):
        ends.append(len(data))
    return ends


def chunk_set(text: str) -> dict[str, int]:
    """Digest of each distinct chunk (hash and length in hex) with its length in bytes."""
    data = text.encode("utf-8", "surrogatepass")
    if not data:
        return {}
    ends = chunk_ends(data)
    return {f"{xxh32_intdigest(data[a:b]):08x}{b - a:02x}": b - a for a, b in zip([0, *ends], ends)}


def fingerprint(chunks: dict[str, int]) -> str:
    """Text form of a chunk set: its digests in order, ten hex digits each."""
    return "".join(sorted(chunks))


def likeness(a: dict[str, int], b: dict[str, int]) -> float:
    """Share of the smaller chunk set, by length, that the other one contains.

    Two empty sets are alike (1.0); an empty and a filled one are not (0.0).
    """
    if not a or not b:
        return float(a == b)
    shared = sum(a[c] for c in a.keys() & b.keys())
    return shared / min(sum(a.values()), sum(b.values()))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row; null texts count as empty, which gives ''."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in text_slices(batch):
                marks = [fingerprint(chunk_set(t or "")) for t in rows["text"]]
                yield pd.DataFrame({"doc_id": rows["doc_id"].array, "fingerprint": marks})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, fingerprint string")


def beside_next(docs: DataFrame) -> DataFrame:
    """Deal documents out in runs of descending id, each run followed by the document after it.

    Returns ``doc_id``, ``text`` and ``border`` in partitions sorted for
    reading: rows with ``border`` 0 are the run, the first row with ``border``
    1 is the document that follows it; the run of the smallest ids is followed by
    the largest id.  A null id counts as the smallest; rows with equal ids are ordered by a hash of their texts.
    """
    spark = docs.sparkSession
    runs = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("place", F.coalesce("doc_id", F.lit(-(1 << 63))))
    bounds = docs.select("doc_id").approxQuantile("doc_id", [i / runs for i in range(1, runs)], 0.1 / runs)
    bounds = np.unique(np.array(bounds, np.int64))

    @F.pandas_udf("int")
    def run_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy(), side="right"))

    docs = docs.withColumn("run", run_of("place"))
    tops = sorted(docs.groupBy("run").agg(F.max("place")).collect())
    after = [(run, tops[i - 1][1]) for i, (run, _) in enumerate(tops)]
    following = docs.drop("run").join(
        F.broadcast(spark.createDataFrame(after, "run int, place long")), "place").select(docs.columns)
    return (docs.withColumn("border", F.lit(0)).union(following.withColumn("border", F.lit(1)))
            .repartitionById(runs, "run")
            .sortWithinPartitions("border", F.desc("place"), F.xxhash64("text"))
            .select("doc_id", "text", "border"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint each document, an edited copy of it, and compare both and the next document.

    The edited copy has its last third (code points, rounded down) replaced by
    as many from the start of the next document in descending ``doc_id``, or by all
    of them if there are fewer.  One row per input row; null texts count as empty.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for batch in batches:
            for rows in text_slices(batch):
                out = []
                for doc_id, text, border in rows.itertuples(index=False):
                    own = chunk_set(text)
                    if before:
                        last_id, last_text, last = before
                        third = len(last_text) // 3
                        edited = last_text[:len(last_text) - third] + text[:third]
                        changed = chunk_set(edited)
                        out.append((last_id, len(last_text), sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                                    fingerprint(last), fingerprint(changed), likeness(last, changed),
                                    likeness(last, own)))
                    before = None if border else (doc_id, text, own)
                frame = pd.DataFrame(out, columns=columns)
                yield frame.astype({"doc_id": "Int64"})

    columns = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    return beside_next(docs).mapInPandas(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies."""
    return edited_fingerprints(read_table(spark, tables_dir, "documents"))
