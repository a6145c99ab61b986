"""Joins that stay balanced when a few keys hold a large share of the rows.

The meal log is heavily skewed on ``image_path``: a demo photo can be shared by
a tenth of all logged meals (in the worst case a third), while the other side
holds one row per photo.  A plain shuffle join would send every log row of the
hot photo to a single task.

``hot_key_join`` joins a large table to a *nested* table that has exactly one
row per key (for instance each photo with the array of its detections) and
treats keys by how often the large side has them:

* **hot keys** -- the ``max_hot_keys`` most frequent keys with at least
  ``min_rows`` rows, if their nested row is small.  These nested rows are
  broadcast; number, elements and bytes are all limited, so the broadcast is
  bounded whatever the data.  The large side's rows join where they are read,
  with no shuffle.
* **split keys** -- other keys with at least ``min_rows`` rows.  Their rows are
  dealt over one piece per ``min_rows`` rows, and the nested row is copied to
  each piece, so no task gets a whole key.
* **the rest** -- a plain shuffle join, in the same join as the split keys.

Finding the frequent keys is a partial aggregate (at most one row per key per
map task crosses the network) followed by a bounded top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with fewer rows than this is never treated as hot.
DEFAULT_MIN_ROWS = 100_000
#: At most this many hot keys are split off and broadcast.
DEFAULT_MAX_HOT_KEYS = 1_000
#: A hot key is broadcast only if its nested array has at most this many elements and, written as JSON, characters.
DEFAULT_MAX_ELEMENTS, DEFAULT_MAX_CHARS = 1_000, 100_000
#: At most this many keys are split.  Any other key has less than this fraction of all rows.
MAX_SPLIT_KEYS = 100_000


def frequent_keys(big: DataFrame, key: str, min_rows: int = DEFAULT_MIN_ROWS,
                  max_keys: int = DEFAULT_MAX_HOT_KEYS) -> DataFrame:
    """The most frequent keys of ``big`` with at least ``min_rows`` rows (bounded), and their ``_rows``."""
    return (big.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
            .where(F.col("_rows") >= F.lit(int(min_rows)))
            .orderBy(F.desc("_rows"), F.col(key))
            .limit(int(max_keys)))


def split_join(big: DataFrame, nested: DataFrame, key: str, pieces: DataFrame) -> DataFrame:
    """Inner join on ``key`` that deals the rows of some keys over several pieces.

    ``pieces`` (small, broadcast) has ``key`` and ``_pieces``; keys with 0 pieces are
    left out, keys that it lacks have one.  A row's piece follows from its values, so a
    task that runs again deals its rows alike; only equal rows share a piece for certain.
    """
    pieces = F.broadcast(pieces)
    n = F.coalesce("_pieces", F.lit(1))
    dealt = big.withColumn("_piece", F.xxhash64(*big.columns)).join(pieces, [key], "left").where(n > 0).withColumn(
        "_piece", F.pmod("_piece", n).cast("int")).drop("_pieces")
    copies = nested.join(pieces, [key], "left").where(n > 0).withColumn(
        "_piece", F.explode(F.sequence(F.lit(0), (n - 1).cast("int")))).drop("_pieces")
    return dealt.join(copies, [key, "_piece"]).drop("_piece")


def hot_key_join(big: DataFrame, nested: DataFrame, key: str, array_col: str,
                 min_rows: int = DEFAULT_MIN_ROWS, max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
                 max_elements: int = DEFAULT_MAX_ELEMENTS, max_chars: int = DEFAULT_MAX_CHARS) -> DataFrame:
    """Inner join of ``big`` with ``nested`` (one row per ``key``) on ``key``.

    The result has ``big``'s columns plus ``nested``'s; explode ``array_col``
    afterwards to get one row per element.  Null keys never match.
    """
    frequent = frequent_keys(big, key, min_rows, MAX_SPLIT_KEYS)
    hottest = frequent.orderBy(F.desc("_rows"), F.col(key)).limit(int(max_hot_keys))
    small = (F.size(array_col) <= F.lit(int(max_elements))) & (
        F.length(F.to_json(array_col)) <= F.lit(int(max_chars)))
    hot = F.broadcast(nested.join(F.broadcast(hottest.select(key)), [key], "left_semi").where(small))
    pieces = frequent.join(hot.select(key, F.lit(0).alias("_none")), [key], "left").select(
        key, F.coalesce("_none", F.ceil(F.col("_rows") / F.lit(int(min_rows)))).alias("_pieces"))
    return big.join(hot, [key], "inner").unionByName(split_join(big, nested, key, pieces))
