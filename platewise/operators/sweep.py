"""What other confidence thresholds would do to the items of the whole log."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.geometry import polygon_area
from platewise.operators.detections import MODELS, for_models, with_food
from platewise.operators.items import add_item_measures, plate_counts

#: Thresholds that are compared, in hundredths.
PERCENTS = range(10, 91, 5)


def confidence_sweep(meal_log: DataFrame, detections: DataFrame, nutrition: DataFrame, models: Iterable[str] = MODELS,
                     percents: Iterable[int] = PERCENTS) -> DataFrame:
    """One row per model and threshold: items, their calories, and logged photos with items, dropped and empty.

    A detection counts for all thresholds below its confidence, except those at which its photo is dropped for an
    unknown class: all below the highest confidence of such a detection.  So each detection and each photo stands for
    one range of thresholds.  They are added up by range, and only these few sums are spread over the thresholds.
    """
    spark, percents, models = meal_log.sparkSession, sorted(percents), list(models)

    def passed(confidence: str) -> Column:
        """How many thresholds lie below the confidence."""
        return sum((F.when(F.col(confidence) > p / 100, 1).otherwise(0) for p in percents), F.lit(0))

    known = F.broadcast(nutrition.select("model_name", "class_id", F.lit(True).alias("known")))
    rows = (for_models(detections, models)
            .select("image_path", "model_name", "det_idx", "class_id", passed("confidence").alias("level"),
                    polygon_area("polygon").alias("area_px"))
            .where("level > 0").join(known, ["model_name", "class_id"], "left"))
    unknown = F.col("known").isNull()
    counts = plate_counts(meal_log)
    photos = (rows.groupBy("image_path", "model_name")
              .agg(F.collect_set(F.when(~unknown, F.struct("det_idx", "class_id", "area_px", "level"))).alias("dets"),
                   F.coalesce(F.max(F.when(unknown, F.col("level"))), F.lit(0)).alias("dropped"),
                   F.coalesce(F.max(F.when(~unknown, F.col("level"))), F.lit(0)).alias("level"))
              .join(counts.groupBy("image_path").agg(F.collect_list(F.struct("plate_cm", "log_rows")).alias("plates")),
                    ["image_path"]))

    def spread(ranges: DataFrame, first: Column, last: Column, **sums: str) -> DataFrame:
        """Sums by model and number of the threshold (from 1), for ranges from ``first`` to ``last``."""
        return (ranges.where(first <= last).withColumn("number", F.explode(F.sequence(first, last)))
                .groupBy("model_name", "number").agg(*(F.sum(c).alias(name) for name, c in sums.items())))

    dropped, level = F.col("dropped"), F.col("level")
    by_range = photos.groupBy("model_name", "dropped", "level").agg(F.count(F.lit(1)).alias("n"))
    portions = (photos.select("model_name", "dropped", F.explode("plates").alias("plate"), "dets")
                .select("model_name", "dropped", "plate.*", F.explode("dets").alias("det"))
                .select("model_name", "dropped", "plate_cm", "log_rows", "det.class_id", "det.area_px", "det.level"))
    items = (add_item_measures(with_food(portions, nutrition), tenths_suffix="_tenths")
             .groupBy("model_name", "dropped", "level")
             .agg(F.sum("log_rows").alias("n"), F.sum(F.col("calories_tenths") * F.col("log_rows")).alias("tenths")))
    grid = spark.createDataFrame([(m, i, p) for m in models for i, p in enumerate(percents, 1)],
                                 "model_name string, number int, threshold_pct int")
    keys, n_photos = ["model_name", "number"], counts.agg(F.count_distinct("image_path")).first()[0]
    joined = (grid.join(spread(items, dropped + 1, level, n_items="n", tenths="tenths"), keys, "left")
              .join(spread(by_range, dropped + 1, level, photos_with_items="n"), keys, "left")
              .join(spread(by_range, F.lit(1), dropped, photos_dropped="n"), keys, "left").na.fill(0))
    return joined.select(
        "model_name", "threshold_pct", "n_items", (F.col("tenths") / 10.0).alias("total_calories"), "photos_with_items",
        "photos_dropped", (F.lit(n_photos) - F.col("photos_with_items") - F.col("photos_dropped")).alias("photos_empty"))
