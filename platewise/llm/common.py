"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.session import checkpoint_root


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder: computed once, and
    still readable after an executor is lost."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, rows: int = 100_000) -> DataFrame:
    """A stored table with a hint to broadcast it if it has at most ``rows`` rows; else Spark picks the join."""
    return F.broadcast(df) if df.count() <= rows else df


def fold(doc_id: Column, folds: int = 5) -> Column:
    """Stable fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def bounded_sample(df: DataFrame, key: Column, rows: int, count: int | None = None) -> DataFrame:
    """About ``rows`` rows picked by a hash of ``key`` (all, if fewer).

    The choice depends on the key alone, not on partitions or row order.
    """
    count = df.count() if count is None else count
    if count <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 40)) < int((1 << 40) * rows / count))


def whole_groups(batches: Iterable[pd.DataFrame], key: str, rows: int) -> Iterator[pd.DataFrame]:
    """Regroup batches sorted by ``key`` into frames of about ``rows`` rows
    that never split the rows of one key."""
    held: list[pd.DataFrame] = []
    size = 0
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        size += len(batch)
        if size < rows:
            continue
        frame = pd.concat(held, ignore_index=True)
        keys = frame[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield frame.iloc[:cut]
        held, size = [frame.iloc[cut:]], len(frame) - cut
    if held:
        yield pd.concat(held, ignore_index=True)


def text_slices(batch: pd.DataFrame, column: str = "text", chars: int = 1_000_000) -> Iterator[pd.DataFrame]:
    """Cut a batch into runs of rows with about ``chars`` characters of text,
    so that what is built from them stays small however long the texts are."""
    if len(batch):
        part = batch[column].str.len().fillna(0).cumsum().to_numpy() // chars
        for _, rows in batch.groupby(part, sort=False):
            yield rows
