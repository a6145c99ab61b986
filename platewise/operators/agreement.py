"""How far two models agree: which names they give the same food on the same photo."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.geometry import bounding_box
from platewise.operators.detections import DEFAULT_THRESHOLD, filter_confidence, for_models

#: Regions of two models show the same food if their boxes share this part of the area they cover together.
SAME_FOOD = 0.5


def regions_by_photo(photo_runs: DataFrame, detections: DataFrame, class_names: DataFrame, model: str,
                     threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One row per photo that ``model`` ran on without an error, with its kept regions (none: an empty array).

    A region has det_idx, food (the lower-cased class name) and its box as shares of the photo's width and height,
    null without vertices or photo size.  Photos with an unknown class id are left out.
    """
    box = bounding_box("polygon")
    names = class_names.where(F.col("model_name") == model).select(
        "class_id", F.lower("food_item").alias("food"), F.lit(True).alias("known"))
    kept = filter_confidence(for_models(detections, model), threshold).select(
        "image_path", "det_idx", "class_id", *(c.cast("double").alias(n) for n, c in box.items()))
    photos = (kept.join(F.broadcast(names), ["class_id"], "left").groupBy("image_path")
              .agg(F.collect_set(F.struct("det_idx", "food", *box)).alias("found"),
                   F.max(F.col("known").isNull()).alias("unknown")))
    runs = (for_models(photo_runs, model).groupBy("image_path")
            .agg(F.first("status").alias("status"), F.first("width").alias("width"), F.first("height").alias("height"))
            .where("status <> 'error'"))

    def share(value: Column, size: str) -> Column:
        return F.when(F.col(size) != 0, value / F.col(size))

    regions = F.transform("found", lambda r: F.struct(
        r["det_idx"].alias("det_idx"), r["food"].alias("food"),
        share(r["box_x_min"], "width").alias("x0"), share(r["box_x_max"], "width").alias("x1"),
        share(r["box_y_min"], "height").alias("y0"), share(r["box_y_max"], "height").alias("y1")))
    return (runs.join(photos, ["image_path"], "left").where(~F.coalesce("unknown", F.lit(False)))
            .select("image_path", regions.alias("regions")))


def overlap(a: Column, b: Column) -> Column:
    """Area that two boxes share, divided by the area they cover together; null if there is none."""
    width = F.greatest(F.least(a["x1"], b["x1"]) - F.greatest(a["x0"], b["x0"]), F.lit(0.0))
    height = F.greatest(F.least(a["y1"], b["y1"]) - F.greatest(a["y0"], b["y0"]), F.lit(0.0))
    boxed = a["x0"].isNotNull() & a["y0"].isNotNull() & b["x0"].isNotNull() & b["y0"].isNotNull()
    together = sum((r["x1"] - r["x0"]) * (r["y1"] - r["y0"]) for r in (a, b)) - width * height
    return F.when(boxed & (together > 0), width * height / together)


def model_agreement(photo_runs: DataFrame, detections: DataFrame, class_names: DataFrame, model_a: str, model_b: str,
                    threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Regions of ``model_a`` by the name it gives them and the name ``model_b`` gives the same food.

    Compared are the photos that both models ran on.  The same food is the ``model_b`` region whose box overlaps most,
    if by at least ``SAME_FOOD`` (ties: the lowest det_idx); ``food_b`` is null if there is none.  Regions are compared
    inside each photo's row, so no pairs are shuffled.
    """
    photos = regions_by_photo(photo_runs, detections, class_names, model_a, threshold).join(
        regions_by_photo(photo_runs, detections, class_names, model_b, threshold)
        .withColumnRenamed("regions", "others"), ["image_path"])
    rows = photos.select(F.explode("regions").alias("a"), "others")
    partners = F.transform("others", lambda b: F.struct(
        overlap(F.col("a"), b).alias("overlap"), (-b["det_idx"]).alias("order"), b["food"].alias("food")))
    best = F.array_max(F.filter(partners, lambda p: p["overlap"] >= SAME_FOOD))
    return (rows.groupBy(F.col("a.food").alias("food_a"), best["food"].alias("food_b"))
            .agg(F.count(F.lit(1)).alias("n_regions")))
