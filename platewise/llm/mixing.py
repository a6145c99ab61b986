"""Mix sources to target weights by temperature.

Each source's share of the tokens is raised to an exponent: 1 keeps the natural
mix, 0 gives every source the same weight.  The exponent is found by bisection,
and the weights are realised by reading each source's blocks of documents in
permuted order, as often as its part of the token budget asks for.  Everything
is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from platewise.llm.common import broadcast_if_small, read_table, stored

#: Blocks that the documents of a source are dealt into; the last pass over a source ends between two blocks.
BLOCKS = 1024
STEPS = 30


def token_count(text: Column) -> Column:
    """Words of a text: runs of anything but white space (0 for null)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _block(doc: Column, source: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit("block"), source, doc), F.lit(BLOCKS)).cast("int")


def _mix(sources: DataFrame, exponent: float, budget: int | None) -> DataFrame:
    """``sources`` with ``weight`` and ``repeats``, how often each source is read."""
    everything = Window.partitionBy()
    raised = F.pow(F.col("tokens").cast("double"), F.lit(exponent))
    mixed = sources.withColumn("weight", raised / F.sum(raised).over(everything))
    total = F.max(F.col("tokens") / F.col("weight")).over(everything) if budget is None else F.lit(float(budget))
    return mixed.withColumn("repeats", total * F.col("weight") / F.col("tokens"))


def source_weights(sources: DataFrame, target_entropy: float | None = None, most_repeats: float | None = None,
                   budget: int | None = None) -> DataFrame:
    """Find the exponent and return ``source``, ``tokens``, ``weight`` and ``repeats``.

    Exactly one target is given.  ``target_entropy`` (in nats) takes the mix
    nearest to the natural one that is at least so even; ``most_repeats`` takes
    the most even mix that reads no source more often than that.  Targets out
    of reach give the nearest mix with an exponent from 0 to 1.  Without a
    ``budget`` of tokens, the smallest one is taken that leaves out no document.
    """
    if (target_entropy is None) == (most_repeats is None):
        raise ValueError("give either target_entropy or most_repeats")
    low, high = 0.0, 1.0
    for _ in range(STEPS):
        middle = (low + high) / 2
        entropy, repeats = _mix(sources, middle, budget).agg(
            -F.sum(F.col("weight") * F.log("weight")), F.max("repeats")).first()
        if entropy is None:
            break
        if (entropy >= target_entropy) if most_repeats is None else (repeats > most_repeats):
            low = middle
        else:
            high = middle
    return _mix(sources, low if most_repeats is None else high, budget)


def mix_sources(docs: DataFrame, target_entropy: float | None = None, most_repeats: float | None = None,
                budget: int | None = None) -> DataFrame:
    """Repeat or thin out the documents of each source to meet the target weights.

    ``docs`` needs ``doc_id``, ``text`` and ``source``.  Returns a row per
    copy: ``row`` (the input row), ``n_tokens``, ``epoch`` (which reading of the
    source, from 0) and ``block`` (the place in that reading's permutation of
    blocks).  Reading by epoch and block gives the mix in training order.

    A null source is a source of its own.  Sources without any token are read
    once.  Repeated rows are copied alike.  No rows give no rows.
    """
    docs = docs.select(F.struct("*").alias("row"), F.col("source").cast("string").alias("source"),
                       token_count(F.col("text")).alias("n_tokens"), _block(F.col("doc_id"), F.col("source")).alias("at"))
    blocks = stored(docs.groupBy("source", "at").agg(F.sum("n_tokens").alias("tokens")))
    sources = stored(blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")).where("tokens > 0"))
    weights = source_weights(sources, target_entropy, most_repeats, budget).select(
        F.col("source").alias("name"), F.col("tokens").alias("total"), "repeats")
    before = F.sum("tokens").over(Window.partitionBy("source").orderBy("at")) - F.col("tokens") / 2
    part = (F.col("repeats") - F.floor("repeats")) * F.col("total")
    plan = blocks.join(weights, F.col("source").eqNullSafe(F.col("name"))).withColumn("before", before).groupBy(
        "name").agg(F.first(F.floor("repeats")).cast("int").alias("whole"),
                    F.coalesce(F.max(F.when(F.col("before") < part, F.col("at"))), F.lit(-1)).alias("last"))
    plan = broadcast_if_small(stored(plan))
    copies = F.coalesce(F.col("whole") + (F.col("at") <= F.col("last")).cast("int"), F.lit(1))
    out = docs.join(plan, F.col("source").eqNullSafe(F.col("name")), "left").where(copies > 0).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), copies - 1)))
    turn = F.xxhash64(F.lit("turn"), "epoch")
    return out.select("row", "n_tokens", "epoch",
                      F.pmod(F.col("at") * (2 * F.pmod(turn, F.lit(BLOCKS)) + 1) + F.shiftright(turn, 20),
                             F.lit(BLOCKS)).cast("int").alias("block"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most even mix of sources that keeps every document and reads none more than twice."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents").select("doc_id", "text", "source"), most_repeats=2.0)
    return mixed.select("row.doc_id", "row.source", "n_tokens", "epoch", "block")
