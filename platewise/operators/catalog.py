"""Class-name to catalog lookup.

A model's class name finds its catalog row by exact equality of the
lower-cased name with ``food_key`` (no trimming, no Unicode normalisation);
otherwise the whole ``default`` row is used.  The fallback is by row, never by
column: a matched food lacking a value gets 0.0, not the default's value.

Both inputs are small, fixed-size dimensions, so the lookup is computed once
per class (not per detection) and the result is broadcast to detections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.schemas import CATALOG_MEASURES

_VALUE_COLUMNS = ["density"] + CATALOG_MEASURES + ["ingredients"]


def _with_catalog(names: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach to each row of ``names`` (with ``food_item``) its catalog row.

    First a lookup of the lower-cased name gives the hit flag; the join key is
    then the name itself on a hit and 'default' otherwise, so one equi-join
    brings the whole matching row.
    """
    keys = catalog.select(F.col("food_key").alias("_hit_key"))
    flagged = (names
               .withColumn("_lookup", F.lower(F.col("food_item")))
               .join(F.broadcast(keys), F.col("_lookup") == F.col("_hit_key"), "left")
               .withColumn("catalog_hit", F.col("_hit_key").isNotNull())
               .withColumn("_join_key", F.coalesce(F.col("_hit_key"), F.lit("default"))))
    values = catalog.select(F.col("food_key").alias("_join_key"), *_VALUE_COLUMNS)
    return (flagged.join(F.broadcast(values), ["_join_key"], "left")
            .select(*names.columns, F.col("_join_key").alias("food_key"), "catalog_hit", *_VALUE_COLUMNS))


def class_nutrition(class_names: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per (model_name, class_id) with its food name and catalog values.

    Inputs are the checked dimensions from ``load_class_names`` and
    ``load_catalog``.  Output columns: model_name, class_id, food_item,
    food_key, catalog_hit, density, the eight per-100 g values, ingredients.
    """
    return _with_catalog(class_names.select("model_name", "class_id", "food_item"), catalog)


def lookup_nutrition(class_names: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per distinct class name with the catalog row it resolves to."""
    names = class_names.select("food_item").distinct()
    return _with_catalog(names, catalog).select(
        "food_item", "food_key", "catalog_hit", "density", *CATALOG_MEASURES)


def catalog_misses(class_names: DataFrame, catalog: DataFrame) -> DataFrame:
    """Class-name rows whose lower-cased name equals no catalog key."""
    keys = catalog.select(F.col("food_key").alias("_key"))
    return (class_names
            .join(F.broadcast(keys), F.lower(F.col("food_item")) == F.col("_key"), "left_anti")
            .select("model_name", "class_id", "food_item"))
