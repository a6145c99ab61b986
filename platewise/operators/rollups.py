"""Dashboard figures computed straight from the meal log and detections.

These never build the item table.  The log is first reduced to row counts
per (photo, plate) -- a partial aggregate that collapses photos shared by
many meals -- and each photo's items are weighted by that count.  Sums are
exact (whole tenths in 64-bit integers).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.operators.detections import MODELS
from platewise.operators.items import items_by_plate, plate_counts
from platewise.operators.reports import TOTALS
from platewise.operators.skew import hot_key_join


def ids_with_items(meal_log: DataFrame, items_per_photo: DataFrame, skew: dict | None) -> DataFrame:
    """(image_id, model_name) of every log row whose photo has an item under that model."""
    models_by_photo = (items_per_photo.groupBy("image_path")
                       .agg(F.collect_set("model_name").alias("_models")))
    ids = meal_log.select("image_id", "image_path").where(F.col("image_id").isNotNull()).distinct()
    joined = hot_key_join(ids, models_by_photo, "image_path", "_models", **(skew or {}))
    return joined.select("image_id", F.explode("_models").alias("model_name"))


def calories_by_food(counts: DataFrame, items_per_photo: DataFrame) -> DataFrame:
    """Exact calorie total per food name over every logged meal.

    ``counts`` is ``plate_counts(meal_log)`` and ``items_per_photo`` is
    ``photo_items(...)`` for one model.
    """
    rows = items_by_plate(counts, items_per_photo).where(F.col("food_item").isNotNull())
    return (rows.groupBy("food_item")
            .agg((F.sum(F.col("calories_tenths") * F.col("log_rows")) / F.lit(10.0)).alias("total_calories")))


def headline_by_model(spark: SparkSession, meal_log: DataFrame, items_per_photo: DataFrame,
                      models: Iterable[str] = MODELS, skew: dict | None = None) -> DataFrame:
    """Headline figures per model, each from that model's items only.

    ``items_per_photo`` is ``photo_items`` computed for all ``models`` at once.
    A model without items gives 0 meals, 0.0 totals and a null mean.
    """
    counts = plate_counts(meal_log)
    rows = items_by_plate(counts, items_per_photo)
    n = F.col("log_rows")
    figures = rows.groupBy("model_name").agg(
        *[(F.sum(F.col(f"{src}_tenths") * n) / F.lit(10.0)).alias(name) for name, src in TOTALS],
        F.sum(F.col("nutrition_density_tenths") * n).alias("_density_tenths"),
        F.sum(F.when(F.col("nutrition_density_tenths").isNotNull(), n)).alias("_density_rows"),
    )
    # Meals: distinct ids of log rows whose photo has at least one item.
    meals = (ids_with_items(meal_log, items_per_photo, skew)
             .groupBy("model_name").agg(F.count_distinct("image_id").alias("meal_count")))
    names = spark.createDataFrame([(m,) for m in models], "model_name string")
    out = names.join(F.broadcast(figures), ["model_name"], "left").join(F.broadcast(meals), ["model_name"], "left")
    return out.select(
        "model_name",
        F.coalesce(F.col("meal_count"), F.lit(0)).cast("bigint").alias("meal_count"),
        *[F.coalesce(F.col(name), F.lit(0.0)).alias(name) for name, _ in TOTALS],
        (F.col("_density_tenths") / (F.col("_density_rows") * F.lit(10.0))).alias("avg_nutrition_density"),
    )


def nutrient_totals_from_log(meal_log: DataFrame, items_per_photo: DataFrame,
                             skew: dict | None = None) -> DataFrame:
    """Meal count and the six exact totals over all items of the log (one model)."""
    counts = plate_counts(meal_log)
    rows = items_by_plate(counts, items_per_photo)
    n = F.col("log_rows")
    totals = rows.agg(*[(F.coalesce(F.sum(F.col(f"{src}_tenths") * n), F.lit(0)) / F.lit(10.0)).alias(name)
                        for name, src in TOTALS])
    meals = ids_with_items(meal_log, items_per_photo, skew)
    count = meals.agg(F.count_distinct("image_id").alias("meal_count")).withColumn("_one", F.lit(1))
    return (count.join(totals.withColumn("_one", F.lit(1)), ["_one"], "inner")
            .select("meal_count", *[name for name, _ in TOTALS]))
