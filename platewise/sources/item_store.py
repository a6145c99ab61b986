"""The item table on storage: Parquet partitioned by ``model_name``.

Layout: ``<store>/model_name=<model>/part-*.parquet``.  Rows without a model
(imported from the older store) live in the null partition, apart from every
model's.  Photos that gave no items are recorded beside the table, in hidden folders that the
table scan skips: ``<store>/_dropped/model_name=<model>`` for those dropped for an
unknown class id, ``<store>/_failed/model_name=<model>`` for those that no model could read.

Replacing a model overwrites that model's folder only (a static overwrite),
so other models' rows are untouched and an empty replacement really removes
the old rows.  Readers always pass the declared schema, so an empty or
missing store reads as an empty typed table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.schemas import ITEM_COLUMNS, ITEMS
from platewise.session import work_dir

DROPPED_DIR, FAILED_DIR = "_dropped", "_failed"
DROPPED = "model_name string, image_path string, class_ids array<int>"
FAILED = "model_name string, image_path string, error string"


def default_store(spark: SparkSession) -> str:
    """A fresh item-store folder under the session's checkpoint root."""
    return f"{work_dir(spark, 'item-store')}/items"


def _conformed(items: DataFrame) -> DataFrame:
    return items.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ITEMS.fields])


def write_items(items: DataFrame, store: str) -> None:
    """Append item rows, creating the table on first write; never de-duplicates."""
    (_conformed(items).write.mode("append").partitionBy("model_name").parquet(store))


def _model_folder(store: str, model: str) -> str:
    """Folder of a model's rows, with the characters escaped that Spark escapes in partition folders."""
    escaped = "".join(f"%{ord(c):02X}" if c < " " or c in "\"#%'*/:=?\\\x7f{[]^" else c for c in model)
    return f"{store.rstrip('/')}/model_name={escaped}"


def replace_model_items(items: DataFrame, store: str, model: str) -> None:
    """Replace every stored row of ``model`` with ``items`` (rows of that model).

    Only ``<store>/model_name=<model>`` is rewritten; other models stay.  The
    model's folder is always rewritten, so an empty ``items`` empties it.
    """
    rows = _conformed(items).where(F.col("model_name") == F.lit(model)).drop("model_name")
    rows.write.mode("overwrite").parquet(_model_folder(store, model))


def exists(spark: SparkSession, store: str) -> bool:
    """True when the store folder exists (it may hold no rows)."""
    try:
        spark.read.schema(ITEMS).parquet(store)
        return True
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return False
        raise


def read_items(spark: SparkSession, store: str) -> DataFrame:
    """The whole item table; a missing or empty store gives zero typed rows."""
    if not exists(spark, store):
        return spark.createDataFrame([], ITEMS)
    return spark.read.schema(ITEMS).parquet(store).select(*ITEM_COLUMNS)


def clear_items(spark: SparkSession, store: str) -> bool:
    """Empty the item table but keep it; False (and nothing created) if absent."""
    if not exists(spark, store):
        return False
    (spark.createDataFrame([], ITEMS).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("model_name").parquet(store))
    return True


def record_dropped_photos(dropped: DataFrame, store: str, model: str, mode: str = "overwrite") -> None:
    """Keep the photos a run dropped for unknown class ids (image_path, class_ids); ``append`` keeps earlier records."""
    dropped.select("image_path", "class_ids").write.mode(mode).parquet(_model_folder(f"{store.rstrip('/')}/{DROPPED_DIR}", model))


def record_failed_photos(failed: DataFrame, store: str, model: str, mode: str = "overwrite") -> None:
    """Keep the photos a model failed on (image_path, error); ``append`` keeps earlier records."""
    failed.select("image_path", "error").write.mode(mode).parquet(_model_folder(f"{store.rstrip('/')}/{FAILED_DIR}", model))


def _read_record(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def read_dropped_photos(spark: SparkSession, store: str) -> DataFrame:
    """The photos dropped for unknown class ids: one row per model and photo, however often the model ran.

    ``class_ids`` are the unknown ids of all recorded runs, ascending.  A store without a record gives no rows.
    """
    rows = _read_record(spark, f"{store.rstrip('/')}/{DROPPED_DIR}", DROPPED)
    ids = F.array_sort(F.array_distinct(F.flatten(F.collect_set("class_ids"))))
    return rows.groupBy("model_name", "image_path").agg(ids.alias("class_ids"))


def read_failed_photos(spark: SparkSession, store: str) -> DataFrame:
    """The photos that models failed on, with the reason; repeated records count once."""
    rows = _read_record(spark, f"{store.rstrip('/')}/{FAILED_DIR}", FAILED)
    return rows.select("model_name", "image_path", "error").distinct()
