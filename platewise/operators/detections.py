"""Stored detections: filtering, de-duplication, class resolution and checks.

Detections arrive with exact repeats (rows equal in image_path, model_name and
det_idx are copies).  Repeats are collapsed with partially aggregated
de-duplication after the outline has been reduced to its pixel area on the
map side, so outlines never cross a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.geometry import bounding_box, polygon_area, snap_polygon
from platewise.functions.text import annotated_path, join_ingredients
from platewise.schemas import CATALOG_MEASURES

DETECTION_KEY = ["image_path", "model_name", "det_idx"]
#: Regions at or below this confidence are not used.
DEFAULT_THRESHOLD = 0.25
DEFAULT_MODEL = "best_1"
MODELS = ("best_1", "best_2", "best_3")


def _models(model: str | Iterable[str] | None) -> list[str] | None:
    if model is None:
        return None
    return [model] if isinstance(model, str) else list(model)


def for_models(df: DataFrame, model: str | Iterable[str] | None) -> DataFrame:
    """Rows of the given model name(s); all rows when ``model`` is None."""
    models = _models(model)
    if models is None:
        return df
    if len(models) == 1:
        return df.where(F.col("model_name") == F.lit(models[0]))
    return df.where(F.col("model_name").isin(models))


def filter_confidence(detections: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Detections with confidence strictly above ``threshold`` (null dropped)."""
    return detections.where(F.col("confidence") > F.lit(float(threshold)))


def distinct_detections(detections: DataFrame) -> DataFrame:
    """One row per (image_path, model_name, det_idx)."""
    return detections.dropDuplicates(DETECTION_KEY)


def snapped_outlines(detections: DataFrame) -> DataFrame:
    """Distinct detections with their outline truncated to whole pixels."""
    rows = detections.select(*DETECTION_KEY, "polygon")
    return distinct_detections(rows).select(*DETECTION_KEY, snap_polygon("polygon").alias("polygon"))


def outline_areas(detections: DataFrame) -> DataFrame:
    """Distinct detections with the shoelace area of their snapped outline."""
    rows = detections.select(*DETECTION_KEY, "polygon")
    return distinct_detections(rows.select(*DETECTION_KEY, polygon_area("polygon").alias("area_px")))


def kept_detections(detections: DataFrame, model: str | Iterable[str] | None = DEFAULT_MODEL,
                    threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Distinct detections of the model(s) above the threshold, with ``area_px``.

    Columns: image_path, model_name, det_idx, class_id, confidence, area_px.
    """
    rows = filter_confidence(for_models(detections, model), threshold)
    return distinct_detections(rows.select(
        *DETECTION_KEY, "class_id", "confidence", polygon_area("polygon").alias("area_px")))


def _flag_unknown(kept: DataFrame, classes: DataFrame) -> DataFrame:
    """Attach class rows; ``_photo_unknown`` marks photos with an unknown id."""
    marked = classes.withColumn("_known", F.lit(True))
    joined = kept.join(F.broadcast(marked), ["model_name", "class_id"], "left")
    photo = Window.partitionBy("image_path", "model_name")
    unknown = F.col("_known").isNull()
    return joined.withColumn("_photo_unknown", F.max(unknown).over(photo))


def resolve_detections(kept: DataFrame, classes: DataFrame) -> DataFrame:
    """Kept detections of photos whose every kept class id is known.

    ``classes`` has one row per (model_name, class_id) and any further columns;
    they are carried over.  A photo with one unknown id is dropped whole.
    """
    return (_flag_unknown(kept, classes)
            .where(~F.col("_photo_unknown"))
            .drop("_known", "_photo_unknown"))


def photo_detection_sets(detections: DataFrame, class_names: DataFrame,
                         model: str | Iterable[str] | None = DEFAULT_MODEL,
                         threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One row per photo (per model) with the set of its kept detections.

    ``dets`` is ``array<struct<det_idx, class_id, area_px>>`` ordered by
    det_idx.  Photos with a kept detection whose class id the model's names
    lack are left out.  With a single model the rows are keyed (and
    partitioned) by ``image_path`` alone.

    The outline is reduced to its area before anything is shuffled, and
    repeated rows collapse inside each map task (``collect_set`` aggregates
    partially), so a photo's copies never pile up in one task.
    """
    models = _models(model)
    rows = filter_confidence(for_models(detections, model), threshold).select(
        "image_path", "model_name", "det_idx", "class_id", polygon_area("polygon").alias("area_px"))
    known = class_names.select("model_name", "class_id").withColumn("_known", F.lit(True))
    flagged = rows.join(F.broadcast(known), ["model_name", "class_id"], "left")
    single = models is not None and len(models) == 1
    keys = ["image_path"] if single else ["image_path", "model_name"]
    sets = (flagged.groupBy(*keys)
            .agg(F.collect_set(F.struct("det_idx", "class_id", "area_px")).alias("dets"),
                 F.max(F.col("_known").isNull()).alias("_bad"))
            .where(~F.col("_bad"))
            .select(*keys, F.array_sort("dets").alias("dets")))
    if single:
        sets = sets.withColumn("model_name", F.lit(models[0]))
    return sets


def _item_columns(nutrition: DataFrame) -> DataFrame:
    return nutrition.select("model_name", "class_id", "food_item", "catalog_hit", "density",
                            *CATALOG_MEASURES, join_ingredients("ingredients").alias("ingredients"))


def explode_sets(df: DataFrame, nutrition: DataFrame) -> DataFrame:
    """Explode ``dets`` of ``photo_detection_sets`` rows and attach catalog values."""
    keep = [c for c in df.columns if c != "dets"]
    exploded = (df.select(*keep, F.explode("dets").alias("_d"))
                .select(*keep, "_d.det_idx", "_d.class_id", "_d.area_px"))
    return with_food(exploded, nutrition)


def with_food(detections: DataFrame, nutrition: DataFrame) -> DataFrame:
    """Detections with the name and catalog values of their class."""
    return detections.join(F.broadcast(_item_columns(nutrition)), ["model_name", "class_id"], "inner")


def photo_items(detections: DataFrame, nutrition: DataFrame,
                model: str | Iterable[str] | None = DEFAULT_MODEL,
                threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per kept detection: food, catalog values and pixel area; plate-independent.

    ``nutrition`` is ``class_nutrition``'s output.  Columns: image_path,
    model_name, det_idx, class_id, area_px, food_item, catalog_hit, density,
    the eight per-100 g values, ingredients (text).
    """
    sets = photo_detection_sets(detections, nutrition, model, threshold)
    return explode_sets(sets, nutrition)


def resolve_class_names(detections: DataFrame, class_names: DataFrame,
                        model: str | Iterable[str] | None = DEFAULT_MODEL,
                        threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Kept detections with their class name, photos with unknown ids removed."""
    kept = kept_detections(detections, model, threshold).drop("area_px")
    return (resolve_detections(kept, class_names.select("model_name", "class_id", "food_item"))
            .select("image_path", "model_name", "det_idx", "class_id", "food_item"))


def unknown_class_ids(detections: DataFrame, class_names: DataFrame,
                      model: str | Iterable[str] | None = DEFAULT_MODEL,
                      threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Photos dropped because a kept detection has an id missing from the names.

    One row per image_path: n_kept, n_unknown and the distinct unknown ids in
    ascending order.
    """
    kept = kept_detections(detections, model, threshold).drop("area_px")
    marked = class_names.select("model_name", "class_id").withColumn("_known", F.lit(True))
    flagged = kept.join(F.broadcast(marked), ["model_name", "class_id"], "left")
    unknown = F.col("_known").isNull()
    return (flagged.groupBy("image_path")
            .agg(F.count(F.lit(1)).alias("n_kept"),
                 F.count(F.when(unknown, 1)).alias("n_unknown"),
                 F.array_sort(F.collect_set(F.when(unknown, F.col("class_id")))).alias("class_ids"))
            .where(F.col("n_unknown") > 0))


def validate_detections(detections: DataFrame, class_names: DataFrame) -> DataFrame:
    """One row per distinct detection with its copy count and first problem.

    problem: 'null_polygon', 'short_polygon' (under three vertices),
    'null_confidence', 'confidence_out_of_range' (outside [0, 1]),
    'unknown_class', or null when the detection is usable.
    """
    counted = (detections
               .select(*DETECTION_KEY, "class_id", "confidence",
                       F.col("polygon").isNull().alias("_null_polygon"),
                       F.size("polygon").alias("_n_vertices"))
               .groupBy(*DETECTION_KEY)
               .agg(F.first("class_id").alias("class_id"),
                    F.first("confidence").alias("confidence"),
                    F.first("_null_polygon").alias("_null_polygon"),
                    F.first("_n_vertices").alias("_n_vertices"),
                    F.count(F.lit(1)).alias("n_copies")))
    marked = class_names.select("model_name", "class_id").withColumn("_known", F.lit(True))
    flagged = counted.join(F.broadcast(marked), ["model_name", "class_id"], "left")
    conf = F.col("confidence")
    problem = (F.when(F.col("_null_polygon"), F.lit("null_polygon"))
               .when(F.col("_n_vertices") < 3, F.lit("short_polygon"))
               .when(conf.isNull(), F.lit("null_confidence"))
               .when(F.isnan(conf) | (conf < 0.0) | (conf > 1.0), F.lit("confidence_out_of_range"))
               .when(F.col("_known").isNull(), F.lit("unknown_class")))
    return flagged.select(*DETECTION_KEY, "class_id", "n_copies", problem.alias("problem"))


def annotation_overlay(detections: DataFrame, class_names: DataFrame,
                       model: str | Iterable[str] | None = DEFAULT_MODEL,
                       threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """What was drawn on each photo: one row per shown detection.

    Label (null for an unknown id), confidence, outline and bounding box.
    """
    rows = distinct_detections(filter_confidence(for_models(detections, model), threshold))
    names = class_names.select("model_name", "class_id", "food_item")
    joined = rows.join(F.broadcast(names), ["model_name", "class_id"], "left")
    box = bounding_box("polygon")
    return joined.select(
        "image_path", "det_idx", annotated_path("image_path").alias("annotated_path"),
        "food_item", "confidence",
        *[box[k].alias(k) for k in ("box_x_min", "box_y_min", "box_x_max", "box_y_max")],
        "polygon")


def detections_by_photo(photo_runs: DataFrame, detections: DataFrame) -> DataFrame:
    """Stored detections nested per inference run, as a segmenter emits them.

    One row per distinct (image_path, model_name) of ``photo_runs`` with an
    array of the run's distinct detections ordered by det_idx (empty when the
    run found nothing).
    """
    runs = photo_runs.select("image_path", "model_name").distinct()
    dets = (distinct_detections(detections)
            .groupBy("image_path", "model_name")
            .agg(F.array_sort(F.collect_list(F.struct(
                "det_idx", "class_id", "confidence", "polygon"))).alias("detections")))
    return (runs.join(dets, ["image_path", "model_name"], "left")
            .select("image_path", "model_name",
                    F.coalesce(F.col("detections"),
                               F.array().cast(dets.schema["detections"].dataType)).alias("detections")))


def explode_items(per_photo: DataFrame, column: str = "detections") -> DataFrame:
    """One row per element of each photo's detection array, with its position.

    A photo with an empty (or null) array yields no row.
    """
    element_fields = per_photo.schema[column].dataType.elementType.fieldNames()
    keep = [c for c in per_photo.columns if c != column]
    return (per_photo.select(*keep, F.posexplode(column).alias("pos", "_item"))
            .select(*keep, F.col("pos").cast("int").alias("pos"),
                    *[F.col("_item")[f].alias(f) for f in element_fields]))
