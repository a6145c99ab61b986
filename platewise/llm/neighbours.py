"""Approximate nearest neighbours through learned partitions.

A neighbour graph over a bounded sample is cut into equally large parts with
few links between them.  A small classifier learns which part a vector's
neighbours lie in; it files every vector under one part and sends a query to
the most probable ones, where exact distances decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise.llm.common import bounded_sample, read_table, stored

#: Vectors learned from at most, links per vector in their graph, parts it is cut into, and parts searched per query.
SAMPLE, LINKS, PARTS, PROBES = 8_000, 10, 32, 24
HIDDEN, ROUNDS, STEP = 64, 40, 3e-3
#: Vectors and queries compared in one task at most, and distances held at once.
BLOCK = 4096
PAIRS_AT_ONCE = 100_000


def usable(vector: Column) -> Column:
    """True for vectors with a direction: no null, NaN or infinite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def neighbour_graph(x: np.ndarray, links: int) -> np.ndarray:
    """Row numbers of each row's nearest other rows."""
    links = min(links, len(x) - 1)
    norm, out = (x ** 2).sum(1), np.empty((len(x), links), np.int64)
    for i in range(0, len(x), 1000):
        d = norm - 2 * x[i:i + 1000] @ x.T
        d[np.arange(len(d)), np.arange(i, i + len(d))] = np.inf
        out[i:i + 1000] = np.argpartition(d, links - 1, axis=1)[:, :links]
    return out


def balanced_parts(x: np.ndarray, graph: np.ndarray, parts: int) -> np.ndarray:
    """Cut the graph in halves until there are ``parts`` parts (a power of two) of equal size.

    A half starts from the widest direction of its vectors; then as many nodes
    as help change sides in pairs until no exchange saves links.
    """
    part = np.zeros(len(x), np.int64)
    a, b = np.repeat(np.arange(len(graph)), graph.shape[1]), graph.ravel()
    while parts > 1:
        side = np.zeros(len(x), bool)
        for p in np.unique(part):
            own = np.flatnonzero(part == p)
            centred = x[own] - x[own].mean(0)
            along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
            side[own[np.argsort(along, kind="stable")[len(own) // 2:]]] = True
        inside = part[a] == part[b]
        u, v = np.r_[a[inside], b[inside]], np.r_[b[inside], a[inside]]
        for _ in range(20):
            gain = np.bincount(u, np.where(side[u] != side[v], 1, -1), minlength=len(x))
            moved = 0
            for p in np.unique(part):
                own = np.flatnonzero(part == p)
                ones, zeros = (s[np.argsort(-gain[s], kind="stable")] for s in (own[side[own]], own[~side[own]]))
                n = min(len(ones), len(zeros))
                swap = int((gain[ones[:n]] + gain[zeros[:n]] > 2).sum() * 0.5 + 0.5)
                side[ones[:swap]], side[zeros[:swap]] = False, True
                moved += swap
            if not moved:
                break
        part = 2 * part + side
        parts //= 2
    return part


@dataclass
class Router:
    """A classifier with one hidden layer that gives each part's probability."""

    mean: np.ndarray
    scale: float
    layers: list[np.ndarray]

    @classmethod
    def fit(cls, x: np.ndarray, wanted: np.ndarray, seed: int = 1) -> Router:
        """Learn the share of neighbours in each part by Adam on the cross entropy."""
        rng = np.random.default_rng(seed)
        mean, scale = x.mean(0), float(x.std()) or 1.0
        x, width = (x - mean) / scale, x.shape[1]
        layers = [rng.normal(0, (2 / width) ** 0.5, (width, HIDDEN)), np.zeros(HIDDEN),
                  rng.normal(0, HIDDEN ** -0.5, (HIDDEN, wanted.shape[1])), np.zeros(wanted.shape[1])]
        first, second, step = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
        for _ in range(ROUNDS):
            for rows in np.array_split(rng.permutation(len(x)), max(len(x) // 128, 1)):
                hidden = np.maximum(x[rows] @ layers[0] + layers[1], 0)
                out = hidden @ layers[2] + layers[3]
                p = np.exp(out - out.max(1, keepdims=True))
                slope = (p / p.sum(1, keepdims=True) - wanted[rows]) / len(rows)
                back = (slope @ layers[2].T) * (hidden > 0)
                step += 1
                for i, g in enumerate((x[rows].T @ back, back.sum(0), hidden.T @ slope, slope.sum(0))):
                    first[i] += 0.1 * (g - first[i])
                    second[i] += 0.001 * (g * g - second[i])
                    layers[i] -= STEP * (first[i] / (1 - 0.9 ** step)) / (
                        np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
        return cls(mean, scale, layers)

    def ranking(self, x: np.ndarray) -> np.ndarray:
        """Parts from most to least probable, for each row."""
        hidden = np.maximum((x - self.mean) / self.scale @ self.layers[0] + self.layers[1], 0)
        return np.argsort(-(hidden @ self.layers[2] + self.layers[3]), axis=1, kind="stable")


def learn_router(vectors: DataFrame, parts: int = PARTS, sample: int = SAMPLE) -> Router | None:
    """Fit a router on about ``sample`` of the vectors (``vec_id``, ``embedding``); none if there are no two."""
    rows = bounded_sample(vectors, F.col("vec_id"), sample).select("vec_id", "embedding").toPandas()
    if len(rows) < 2:
        return None
    x = np.stack(rows.sort_values("vec_id", kind="stable")["embedding"].to_numpy()).astype(np.float64)
    graph = neighbour_graph(x, LINKS)
    part = balanced_parts(x, graph, parts)
    near = np.c_[part, part[graph]]
    wanted = np.stack([(near == p).mean(1) for p in range(parts)], 1)
    return Router.fit(x, wanted)


def closest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` rows nearest to each query by Euclidean distance, ties to the smaller id."""
    out = []
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    for rows in np.array_split(np.arange(len(queries)), len(queries) * len(vectors) // PAIRS_AT_ONCE + 1):
        d = np.sqrt(((queries[rows, None] - vectors[None]) ** 2).sum(2))
        d[ids[None] == query_ids[rows, None]] = np.inf
        best = np.argsort(d, axis=1, kind="stable")[:, :k]
        out.append(pd.DataFrame({"query_id": np.repeat(query_ids[rows], best.shape[1]), "vec_id": ids[best].ravel(),
                                 "score": np.take_along_axis(d, best, 1).ravel()}))
    found = pd.concat(out, ignore_index=True)
    return found[np.isfinite(found["score"])]


def nearest(vectors: DataFrame, queries: Column, k: int = 10, parts: int = PARTS, probes: int = PROBES) -> DataFrame:
    """Find the ``k`` nearest other vectors of every row for which ``queries`` holds.

    ``vectors`` needs ``vec_id`` and ``embedding`` (arrays of one length).
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the
    Euclidean distance in double precision).  A query looks into its
    ``probes`` most probable parts, and into more while these hold fewer than
    ``k`` others.  Vectors that are null, zero or hold a null or non-finite
    component take no part; rows with the query's id are not its neighbours.
    Fewer than two usable vectors give no rows.
    """
    kind = "query_id long, rank int, vec_id long, score double"
    usable_rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"),
                                 F.coalesce(queries, F.lit(False)).alias("asks")).where(
        usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    router = learn_router(usable_rows, parts)
    if router is None:
        return vectors.sparkSession.createDataFrame([], kind)
    shared = vectors.sparkSession.sparkContext.broadcast(router)

    @F.pandas_udf("array<int>")
    def ranking(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for x in batches:
            yield pd.Series(list(shared.value.ranking(np.stack(x.to_numpy()))) if len(x) else [], dtype=object)

    filed = stored(usable_rows.withColumn("parts", ranking("embedding")).withColumn("part", F.col("parts")[0]))
    sizes = {r["part"]: r for r in filed.groupBy("part").agg(
        F.count("*").alias("n"), F.sum(F.col("asks").cast("int")).alias("asks")).collect()}
    blocks = F.array(*[F.lit(sizes[p]["n"] // BLOCK + 1 if p in sizes else 0) for p in range(parts)])
    held = F.array(*[F.lit(sizes[p]["n"] if p in sizes else 0) for p in range(parts)])
    turns = sum(s["asks"] for s in sizes.values()) // BLOCK + 1

    deal = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30))
    targets = filed.select("vec_id", "embedding", "part", (deal % blocks[F.col("part")]).cast("int").alias("block"),
                           F.explode(F.sequence(F.lit(0), F.lit(turns - 1))).alias("turn"))
    needed = F.aggregate("parts", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("seen")), lambda so_far, p: F.struct(
        (so_far["n"] + held[p]).alias("n"),
        (so_far["seen"] + ((so_far["seen"] < probes) | (so_far["n"] <= k)).cast("int")).alias("seen")))["seen"]
    asked = filed.where("asks").select(
        "vec_id", "embedding", (deal % turns).cast("int").alias("turn"),
        F.explode(F.slice("parts", F.lit(1), needed)).alias("part"))
    asked = asked.where(blocks[F.col("part")] > 0).withColumn(
        "block", F.explode(F.sequence(F.lit(0), blocks[F.col("part")] - 1)))

    def search(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if not len(own) or not len(others):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return closest(np.stack(own["embedding"].to_numpy()), own["vec_id"].to_numpy(),
                       np.stack(others["embedding"].to_numpy()), others["vec_id"].to_numpy(), k)

    cell = ["part", "block", "turn"]
    found = asked.groupBy(*cell).cogroup(targets.groupBy(*cell)).applyInPandas(
        search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth embedding among all embeddings."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)
