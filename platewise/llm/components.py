"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.common import stored


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Root of every linked node.

    ``links`` has long columns ``a`` and ``b``.  Returns ``node`` and
    ``root``, one row per node that has a link to another node; ``root`` is the
    smallest node of the component and has no row of its own.  Self-links,
    repeated links and links with a null end are ignored.

    Each round points every node at the smallest node it knows, first through
    its larger neighbours and then through its smaller ones, until all
    components are stars.  The number of rounds grows with the logarithm of
    the component size.  Links stay in Spark; neighbours are only reduced to
    their minimum, never gathered.
    """
    current = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = _signature(current)
    while seen[0]:
        both = current.union(current.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = stored(large.distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        current = stored(small.union(lowest).distinct())
        now = _signature(current)
        if now == seen:
            break
        seen = now
    return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
