"""Remove passages that an earlier document already has, line by line.

Documents that overlap are found through hashes of shared runs of lines; each
run points at the first document that holds it, so even a passage found
everywhere costs one link per document.  Two linked documents are aligned as in
patience diff: the longest chain of shared runs in the same order holds them
together, and the lines between are aligned in turn.  Aligned lines are deleted
from the later document, and so are shared runs that changed places.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from platewise.llm.common import read_table, stored

#: Words a shared passage has at least; shorter ones (a licence line, a greeting) are left alone.
LEAST_WORDS = 20


def stripped_lines(text: str) -> list[bytes]:
    return [line.strip() for line in text.encode("utf-8", "surrogatepass").split(b"\n")]


def line_runs(text: str, least_words: int) -> list[tuple[int, int, int]]:
    """From each line on, and up to each line, the shortest run of lines with ``least_words`` words.

    Together these runs cover every line of a shared passage, however its words
    are spread over the lines.  Each run is (hash, first line, line after the last).
    White space around lines and empty lines inside a run don't count.
    """
    lines = stripped_lines(text)
    filled = [i for i, line in enumerate(lines) if line]
    words = list(accumulate((len(lines[i].split()) for i in filled), initial=0))
    onwards = {(start, bisect_left(words, n + least_words)) for start, n in enumerate(words)}
    up_to = {(bisect_right(words, n - least_words) - 1, end) for end, n in enumerate(words)}
    return [(xxh64_intdigest(b"\n".join(lines[i] for i in filled[start:end])), filled[start], filled[end - 1] + 1)
            for start, end in sorted(onwards | up_to) if 0 <= start and end < len(words)]


def longest_chain(places: list[int]) -> list[int]:
    """Indexes of a longest strictly increasing part of ``places``."""
    tops, piles, back = [], [], []
    for i, p in enumerate(places):
        pile = bisect_left(tops, p)
        back.append(piles[pile - 1] if pile else -1)
        tops[pile:pile + 1], piles[pile:pile + 1] = [p], [i]
    chain, i = [], piles[-1] if piles else -1
    while i >= 0:
        chain.append(i)
        i = back[i]
    return chain[::-1]


def gaps_between(matches: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """What lies between the shared runs that stand in the same order in both documents.

    ``matches`` and the gaps are (first line, end line, first line in the earlier
    document, end line there).  Gaps that are empty in one document are left out.
    """
    matches = sorted(matches)
    chain = [matches[i] for i in longest_chain([m[2] for m in matches])]
    gaps = ((a[1], b[0], a[3], b[2]) for a, b in zip(chain, chain[1:]))
    return [g for g in gaps if g[0] < g[1] and g[2] < g[3]]


def aligned_lines(later: list[int], earlier: list[int]) -> list[int]:
    """Places in ``later`` of the lines that a patience diff aligns with equal lines of ``earlier``.

    Equal lines at both ends are aligned, then the longest chain of lines that
    occur once on each side; what lies between those is aligned likewise.
    """
    found, waiting = [], [(0, len(later), 0, len(earlier))]
    while waiting:
        start, end, low, high = waiting.pop()
        while start < end and low < high and later[start] == earlier[low]:
            found.append(start)
            start, low = start + 1, low + 1
        while start < end and low < high and later[end - 1] == earlier[high - 1]:
            end, high = end - 1, high - 1
            found.append(end)
        here, there = Counter(later[start:end]), Counter(earlier[low:high])
        place = {line: i for i, line in enumerate(earlier[low:high], low) if there[line] == 1}
        single = [i for i in range(start, end) if here[later[i]] == 1 and later[i] in place]
        for i in (single[k] for k in longest_chain([place[later[i]] for i in single])):
            found.append(i)
            waiting.append((start, i, low, place[later[i]]))
            start, low = i + 1, place[later[i]] + 1
        if single:
            waiting.append((start, end, low, high))
    return sorted(found)


def merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Line ranges that each document repeats from earlier ones.

    Returns ``doc_id``, ``version`` (a hash of the text, which tells apart rows
    that share an id) and ``cuts``, an array of (``start``, ``stop``) line
    numbers from 0.  Documents that repeat nothing have no row.
    """

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(i, v, *run) for i, v, t in batch.itertuples(index=False) for run in line_runs(t, least_words)]
            frame = pd.DataFrame(found, columns=["doc_id", "version", "mark", "start", "stop"])
            frame["mark"] = frame["mark"].to_numpy(np.uint64).view(np.int64)
            yield frame.astype({"doc_id": "Int64"})

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lines = [np.array([xxh64_intdigest(x) if x else 0 for x in stripped_lines(t)], np.uint64).view(np.int64)
                     for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "version": batch["version"], "lines": lines})

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            matches = [[tuple(m.values()) for m in found] for found in batch.pop("matches")]
            batch["cuts"] = [[{"start": a, "stop": b} for a, b in merge_ranges([m[:2] for m in found])] for found in matches]
            batch["gaps"] = [[dict(zip(("start", "stop", "low", "high"), g)) for g in gaps_between(found)] for found in matches]
            yield batch.astype({"doc_id": "Int64", "other": "Int64"})

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cuts = []
            for gaps, later, earlier in zip(batch["gaps"], batch["lines"], batch["other_lines"]):
                ranges = []
                for start, stop, low, high in (g.values() for g in gaps):
                    filled = start + np.flatnonzero(later[start:stop])
                    there = earlier[low:high]
                    ranges += [(int(i), int(i) + 1) for i in filled[
                        aligned_lines(later[filled].tolist(), there[there != 0].tolist())]]
                cuts.append([{"start": a, "stop": b} for a, b in merge_ranges(ranges)])
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "version": batch["version"], "cuts": cuts})

    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text").where(
        "text is not null")
    marked = stored(texts.mapInPandas(runs, "doc_id long, version long, mark long, start int, stop int"))
    place = F.struct("doc_id", "version", "start", "stop")
    first = stored(marked.groupBy("mark").agg(F.min(place).alias("held"), F.max(place).alias("last")).where(
        "not (held.doc_id <=> last.doc_id and held.version = last.version)").select("mark", "held"))
    matches = marked.join(first, "mark").where("not (doc_id <=> held.doc_id and version = held.version)")
    matches = matches.groupBy("doc_id", "version", F.col("held.doc_id").alias("other"), F.col("held.version").alias(
        "other_version")).agg(F.collect_set(F.struct(
            "start", "stop", F.col("held.start").alias("low"), F.col("held.stop").alias("high"))).alias("matches"))
    cut = "cuts array<struct<start:int,stop:int>>"
    links = stored(matches.mapInPandas(link, f"doc_id long, version long, other long, other_version long, {cut}, "
                                             "gaps array<struct<start:int,stop:int,low:int,high:int>>"))
    open_links = links.where(F.size("gaps") > 0).drop("cuts")
    lines = texts.mapInPandas(hashed, "doc_id long, version long, lines array<long>")
    lines = stored(lines.dropDuplicates(["doc_id", "version"]))
    own = lines.select(F.col("doc_id").alias("own"), F.col("version").alias("own_version"), "lines")
    others = lines.select(F.col("doc_id").alias("held"), F.col("version").alias("held_version"), F.col("lines").alias("other_lines"))
    between = open_links.join(own, F.expr("doc_id <=> own and version = own_version")).join(
        others, F.expr("other <=> held and other_version = held_version")).select(
        "doc_id", "version", "gaps", "lines", "other_lines").mapInPandas(align, f"doc_id long, version long, {cut}")
    cuts = links.select("doc_id", "version", "cuts").union(between)
    return cuts.groupBy("doc_id", "version").agg(F.flatten(F.collect_list("cuts")).alias("cuts"))


def remove_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` without the passages that documents with a smaller ``doc_id`` already have.

    All columns stay; only ``text`` changes.  A document that loses all its
    words goes; one that had none before stays, as do null texts.  A null id
    counts as the smallest.  Rows alike in id and text are one document, so neither
    loses anything to the other.
    """
    cuts = stored(repeated_lines(docs, least_words)).select(
        F.col("doc_id").alias("cut_id"), F.col("version").alias("cut_version"), "cuts")
    packed = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"),
                         F.xxhash64("text").alias("version"))
    packed = packed.join(cuts, F.col("id").eqNullSafe(F.col("cut_id")) & (F.col("version") == F.col("cut_version")), "left")
    kept = F.filter(F.split("row.text", "\n"), lambda line, i: ~F.exists(
        "cuts", lambda cut: (cut["start"] <= i) & (i < cut["stop"])))
    text = F.when(F.col("cuts").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    packed = packed.withColumn("text", text).where(F.col("cuts").isNull() | F.col("text").rlike(r"\S"))
    return packed.select(packed["row"].withField("text", F.col("text")).alias("row")).select("row.*")


def line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which lines of which documents repeat an earlier document, and the text that is left."""
    docs = read_table(spark, tables_dir, "documents")
    return remove_repeated_lines(docs).select("doc_id", "text")
