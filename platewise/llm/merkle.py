"""A Merkle manifest of a dataset, and the check of single rows against it.

Every row is a leaf.  The leaves of each source form a tree of their own; the
tops of these trees, ordered by source, form the tree of the whole dataset.
The levels are stored as rows that name their parent.  To check a copy of a row,
a recursive query climbs from its leaf to the root, adds the hashes of the
siblings at each step and arrives at the root only if the copy is unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise.llm.common import broadcast_if_small, fold, read_table, stored
from platewise.session import work_dir

#: Nodes that share a parent.
FANOUT = 16
#: Spark stops a recursive query at this many rows unless told otherwise.
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

#: Each row of ``climb`` stands for one run of leaves, which share all siblings above the run.
CLIMB_SQL = """
WITH RECURSIVE climb (run, node, folded, siblings, subroot) AS (
  SELECT run, node, folded, '', CAST(NULL AS STRING) FROM {starts}
  UNION ALL
  SELECT c.run, n.parent, transform(c.folded, h -> sha2(n.before || h || n.after, 256)),
         c.siblings || n.before || n.after, coalesce(c.subroot, n.subroot)
  FROM climb c JOIN {nodes} n ON n.node = c.node
)
SELECT run, folded, siblings, subroot FROM climb WHERE node = :root
"""


@dataclass(frozen=True)
class Manifest:
    """``nodes``: all inner nodes but the root (node, parent, hashes of the siblings before and after it, and
    subroot, its own hash if it is the top of a source).  ``runs``: the leaves (key, leaf, claimed) under each
    lowest node.  ``root``: node and hash of the root, null if there are no rows."""

    nodes: DataFrame
    runs: DataFrame
    root: tuple[str, str] | None


def row_hash(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of a row: for each value its length in bytes, ``:`` and its text, or ``-`` for null."""
    parts = []
    for column in columns:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _node(level: int, place: Column, tree: Column) -> Column:
    return F.concat_ws("/", F.lit(str(level)), place.cast("string"), tree)


def _placed(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with their ``place`` in their ``tree`` by ``order``, from 0, and ``n``, the rows of the tree.

    Places are counted within ranges of the sorted rows, so a large tree is shared out over many tasks.
    """
    rows = stored(rows.withColumn("_copy", F.monotonically_increasing_id()))
    ranges = stored(rows.repartitionByRange("tree", *order, "_copy").withColumn("_range", F.spark_partition_id()))
    counts = ranges.groupBy("tree", "_range").agg(F.count(F.lit(1)).alias("_rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("_rows").over(tree.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    counts = stored(counts.select("tree", "_range", F.coalesce(before, F.lit(0)).alias("_before"),
                                  F.sum("_rows").over(tree).alias("n")))
    inside = Window.partitionBy("tree", "_range").orderBy(*order, "_copy")
    return (ranges.withColumn("_inside", F.row_number().over(inside) - 1)
            .join(broadcast_if_small(counts), ["tree", "_range"])
            .withColumn("place", F.col("_before") + F.col("_inside"))
            .drop("_copy", "_range", "_inside", "_before"))


def _runs(nodes: DataFrame, level: int, *kept: str) -> DataFrame:
    """The parents of ``nodes``: place, n, node and hash, with their children's ``hash`` and ``kept`` in order."""
    run = F.floor(F.col("place") / FANOUT).alias("place")
    grouped = nodes.groupBy("tree", run).agg(
        F.array_sort(F.collect_list(F.struct(F.col("place").alias("at"), "hash", *kept))).alias("children"),
        F.ceil(F.first("n") / FANOUT).alias("n"))
    return grouped.select("tree", "place", "n", "children", _node(level, F.col("place"), F.col("tree")).alias("node"),
                          F.sha2(F.array_join("children.hash", ""), 256).alias("hash"))


def _siblings(children: str) -> tuple[Column, Column]:
    """Hashes before and after the child at ``i`` of an exploded run."""
    hashes = F.col(f"{children}.hash")
    return (F.array_join(F.slice(hashes, F.lit(1), F.col("i")), ""),
            F.array_join(F.slice(hashes, F.col("i") + 2, F.lit(FANOUT)), ""))


def _links(runs: DataFrame) -> DataFrame:
    """The children of ``runs`` as node rows."""
    before, after = _siblings("children")
    return (runs.select("node", "children", F.posexplode("children").alias("i", "child"))
            .select(F.col("child.node").alias("node"), F.col("node").alias("parent"), before.alias("before"),
                    after.alias("after"), F.col("child.subroot").alias("subroot")))


def _grow(nodes: DataFrame, level: int, largest: int, folder: str) -> tuple[DataFrame, int]:
    """Build all levels above ``nodes`` and store their links in ``folder``; returns the tops of the trees and their
    level.  ``largest`` is the size of the largest tree."""
    columns = ["tree", "place", "n", "node", "hash"]
    tops = nodes.where("n = 1").select(columns)
    while largest > 1:
        level, largest = level + 1, -(-largest // FANOUT)
        runs = stored(_runs(nodes.where("n > 1"), level, "node", "subroot"))
        _links(runs).write.mode("append").parquet(folder)
        nodes = runs.select(*columns, F.lit(None).cast("string").alias("subroot"))
        tops = tops.unionByName(nodes.where("n = 1").select(columns))
    return tops, level


def build_manifest(leaves: DataFrame, folder: str) -> Manifest:
    """Build the trees over ``leaves`` and store their nodes as Parquet in the new folder ``folder``.

    ``leaves`` has source, key, leaf (the hash of the row) and claimed (the hash of the copy to check; the leaf
    itself, if there is none).  Leaves stand in the order of their key within a source; a null key or source comes
    first and counts as a value of its own, and rows with equal keys stand by their leaf.  Repeated rows are leaves
    of their own.  Other columns are ignored.  No rows give no root.
    """
    spark = leaves.sparkSession
    tree = F.coalesce(F.concat(F.lit("1"), F.col("source").cast("string")), F.lit("0"))
    placed = stored(_placed(leaves.select(tree.alias("tree"), "key", F.col("leaf").alias("hash"), "claimed"),
                            ["key", "hash"]))
    largest = placed.agg(F.max("n")).first()[0]
    nodes, none = f"{folder}/nodes", F.lit(None).cast("string").alias("subroot")
    schema = "node string, parent string, before string, after string, subroot string"
    spark.createDataFrame([], schema).write.parquet(nodes)
    lowest = _runs(placed.where("n > 1"), 1, "key", "claimed")
    alone = placed.where("n = 1").select(
        "tree", "place", "n", F.array(F.struct(F.col("place").alias("at"), "hash", "key", "claimed")).alias("children"),
        _node(0, F.col("place"), F.col("tree")).alias("node"), "hash")
    lowest.unionByName(alone).write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    if largest is None:
        return Manifest(spark.read.parquet(nodes), runs, None)
    tops, _ = _grow(runs.select("tree", "place", "n", "node", "hash", none), 1, -(-largest // FANOUT), nodes)
    sources = stored(_placed(tops.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "node", "hash",
                                         F.col("hash").alias("subroot")), ["source"]))
    root, _ = _grow(sources, 0, sources.count(), nodes)
    return Manifest(spark.read.parquet(nodes), runs, tuple(root.select("node", "hash").first()))


def verify(manifest: Manifest) -> DataFrame:
    """One row for each leaf of the manifest: key, leaf, subroot, root, proof_sha256 (one hash over all siblings from
    the leaf to the root), folded_root (where the claimed copy leads) and verified (whether that is the root)."""
    spark = manifest.runs.sparkSession
    if manifest.root is None:
        return manifest.runs.select(
            F.col("children")[0]["key"].alias("key"), *(F.col("node").alias(c) for c in (
                "leaf", "subroot", "root", "proof_sha256", "folded_root")), F.lit(True).alias("verified"))
    node, root = manifest.root
    alone = F.col("node").startswith("0/")
    before, after = _siblings("children")
    hashes = F.col("children.hash")
    folded = F.transform("children", lambda child, i: F.when(alone, child["claimed"]).otherwise(F.sha2(F.concat(
        F.array_join(F.slice(hashes, F.lit(1), i), ""), child["claimed"],
        F.array_join(F.slice(hashes, i + 2, F.lit(FANOUT)), "")), 256)))
    starts = manifest.runs.select(F.col("node").alias("run"), "node", folded.alias("folded"))
    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        climbed = stored(spark.sql(CLIMB_SQL, {"root": node}, starts=starts, nodes=manifest.nodes))
    finally:
        spark.conf.set(ROW_LIMIT, limit)
    rows = (manifest.runs.select(F.col("node").alias("run"), "children").join(climbed, ["run"])
            .select("*", F.posexplode("children").alias("i", "child")))
    folded_root = F.col("folded")[F.col("i")]
    return rows.select(
        F.col("child.key").alias("key"), F.col("child.hash").alias("leaf"),
        F.coalesce("subroot", F.lit(root)).alias("subroot"), F.lit(root).alias("root"),
        F.sha2(F.concat(before, after, "siblings"), 256).alias("proof_sha256"),
        folded_root.alias("folded_root"), (folded_root == root).alias("verified"))


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check a copy of the documents, in which a fifth have lost their capital letters, against their manifest."""
    docs = read_table(spark, tables_dir, "documents")
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    copy = F.when(fold(F.col("doc_id")) == 0, lowered).otherwise(F.col("text"))
    columns = ["doc_id", "source", "lang", "n_chars"]
    leaves = docs.select("source", F.col("doc_id").alias("key"), row_hash([*columns, "text"]).alias("leaf"),
                         row_hash([*columns, copy]).alias("claimed"))
    checked = verify(build_manifest(leaves, work_dir(spark, "manifest")))
    return checked.withColumnRenamed("key", "doc_id")
