"""Input tables, read with declared schemas, and the checked dimensions.

The fact tables (meal log, detections, inference runs, photo listing, item
store exports) are read lazily.  The two dimensions (class names and food
catalog) are validated with one small aggregate each; the same aggregate
proves their row count, which must stay within ``max_rows`` because every
join against a dimension is a broadcast join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platewise import schemas
from platewise.functions.text import join_ingredients

SCHEMAS = {
    "meal_log": schemas.MEAL_LOG,
    "detections": schemas.DETECTIONS,
    "photo_runs": schemas.PHOTO_RUNS,
    "photo_files": schemas.PHOTO_FILES,
    "photo_bytes": schemas.PHOTO_BYTES,
    "class_names": schemas.CLASS_NAMES,
    "food_catalog": schemas.FOOD_CATALOG,
    "nutrition_items": schemas.LEGACY_ITEMS,
    "nutrition_items_v1": schemas.LEGACY_ITEMS_V1,
}

#: Largest dimension (rows) that is ever broadcast to every task.
MAX_BROADCAST_ROWS = 1_000_000


class CatalogError(ValueError):
    """The food catalog or the class names break a rule the jobs rely on."""


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``, with its declared schema when known."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(path)


def check_bounded(name: str, n_rows: int, max_rows: int = MAX_BROADCAST_ROWS) -> None:
    """Dimensions are broadcast to every task, so their size must be proven small."""
    if n_rows > max_rows:
        raise CatalogError(f"{name} has {n_rows} rows, more than the {max_rows} a dimension may hold")


def load_catalog(catalog: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Check and normalise the food catalog.

    Raises ``CatalogError`` if a food_key is null or repeats, if there is not
    exactly one ``default`` row, or if a density is missing.  Missing
    nutrients become 0.0 and a missing ingredient list becomes empty.
    """
    out = catalog.select(
        "food_key", "density",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in schemas.CATALOG_MEASURES],
        F.coalesce(F.col("ingredients"), F.array().cast(T.ArrayType(T.StringType()))).alias("ingredients"),
    )
    stats = catalog.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("food_key").alias("n_keys"),
        F.count(F.when(F.col("food_key").isNull(), 1)).alias("null_keys"),
        F.count(F.when(F.col("food_key") == F.lit("default"), 1)).alias("n_default"),
        F.count(F.when(F.col("density").isNull(), 1)).alias("null_density"),
    ).first()
    if stats["null_keys"]:
        raise CatalogError(f"{stats['null_keys']} catalog rows have no food_key")
    if stats["n_keys"] != stats["n"]:
        raise CatalogError(f"catalog food_key repeats: {stats['n']} rows, {stats['n_keys']} keys")
    if stats["n_default"] != 1:
        raise CatalogError(f"catalog needs exactly one 'default' row, found {stats['n_default']}")
    if stats["null_density"]:
        raise CatalogError(f"{stats['null_density']} catalog rows have no density")
    check_bounded("food_catalog", stats["n"], max_rows)
    return out


def load_class_names(class_names: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Check the class names: one food name per (model_name, class_id).

    Repeated rows are collapsed; two different names for one id raise
    ``CatalogError``.
    """
    distinct = class_names.select("model_name", "class_id", "food_item").distinct()
    stats = distinct.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("model_name", "class_id").alias("n_keys"),
        F.count(F.when(F.col("model_name").isNull() | F.col("class_id").isNull(), 1)).alias("null_keys"),
    ).first()
    if stats["null_keys"]:
        raise CatalogError(f"{stats['null_keys']} class-name rows lack a model or class id")
    if stats["n_keys"] != stats["n"]:
        raise CatalogError("a (model_name, class_id) has more than one food name")
    check_bounded("class_names", stats["n"], max_rows)
    return distinct


def catalog_with_text(catalog: DataFrame) -> DataFrame:
    """The loaded catalog plus its ingredient list rendered as text."""
    return catalog.withColumn("ingredients_text", join_ingredients("ingredients"))
