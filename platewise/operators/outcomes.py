"""Per-photo inference outcomes: what was found, what failed, what is pending.

A photo's status for a model is 'error' when it has no inference run, when
the run failed, or when a kept detection carries a class id the model's names
lack; 'ok' when it has at least one kept detection; otherwise 'empty'.  All
of these are computed per photo with aggregates -- the log is reduced to its
distinct photos first, so photos shared by many meals cost nothing extra.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.nutrition import DEFAULT_PLATE_CM, portion_weight
from platewise.functions.rounding import with_rounded
from platewise.functions.text import annotated_path
from platewise.operators.detections import DEFAULT_MODEL, DEFAULT_THRESHOLD, for_models, kept_detections


def logged_photos(meal_log: DataFrame) -> DataFrame:
    """Distinct logged photos with the number of log rows for each."""
    return meal_log.groupBy("image_path").agg(F.count(F.lit(1)).alias("log_rows"))


def run_status(photo_runs: DataFrame, model: str | Iterable[str] | None = DEFAULT_MODEL) -> DataFrame:
    """One row per (image_path, model_name) run: its status and error text."""
    return (for_models(photo_runs, model)
            .groupBy("image_path", "model_name")
            .agg(F.first("status").alias("run_status"), F.first("error").alias("run_error")))


def detection_stats(detections: DataFrame, nutrition: DataFrame,
                    model: str | Iterable[str] | None = DEFAULT_MODEL,
                    threshold: float = DEFAULT_THRESHOLD,
                    plate_cm: float = DEFAULT_PLATE_CM) -> DataFrame:
    """Per (image_path, model_name): kept detections, unknown ids and calories.

    ``nutrition`` is ``class_nutrition``'s output (one row per known class).
    ``cal_tenths`` is the exact sum, in tenths, of the one-decimal calories of
    the kept detections at ``plate_cm``; it is only meaningful for photos
    without unknown ids.
    """
    kept = kept_detections(detections, model, threshold)
    classes = nutrition.select("model_name", "class_id", "density", "cal_100g").withColumn("_known", F.lit(True))
    joined = kept.join(F.broadcast(classes), ["model_name", "class_id"], "left")
    weight = portion_weight(F.col("area_px"), F.lit(float(plate_cm)), F.col("density"))
    joined = with_rounded(joined, {"_cal": (weight / F.lit(100.0)) * F.col("cal_100g")}, "_tenths")
    unknown = F.col("_known").isNull()
    return (joined.groupBy("image_path", "model_name")
            .agg(F.count(F.lit(1)).alias("n_kept"),
                 F.count(F.when(unknown, 1)).alias("n_unknown"),
                 F.array_sort(F.collect_set(F.when(unknown, F.col("class_id")))).alias("unknown_ids"),
                 F.sum("_cal_tenths").alias("cal_tenths")))


def _status(has_run, run_status, n_kept, n_unknown):
    return (F.when(~has_run, F.lit("error"))
            .when(run_status == F.lit("error"), F.lit("error"))
            .when(F.coalesce(n_unknown, F.lit(0)) > 0, F.lit("error"))
            .when(F.coalesce(n_kept, F.lit(0)) > 0, F.lit("ok"))
            .otherwise(F.lit("empty")))


def _photo_outcome_rows(meal_log, photo_runs, detections, nutrition, model, threshold):
    photos = logged_photos(meal_log)
    runs = run_status(photo_runs, model).drop("model_name")
    stats = detection_stats(detections, nutrition, model, threshold).drop("model_name")
    joined = (photos.join(runs, ["image_path"], "left")
              .join(stats, ["image_path"], "left"))
    has_run = F.col("run_status").isNotNull()
    status = _status(has_run, F.col("run_status"), F.col("n_kept"), F.col("n_unknown"))
    error = (F.when(~has_run, F.concat(F.lit("no inference run for model "), F.lit(model)))
             .when(F.col("run_status") == F.lit("error"),
                   F.coalesce(F.col("run_error"), F.lit("inference failed")))
             .when(F.coalesce(F.col("n_unknown"), F.lit(0)) > 0,
                   F.concat(F.lit("unknown class id(s): "),
                            F.array_join(F.transform("unknown_ids", lambda i: i.cast("string")), ", "))))
    n_items = F.when(status == F.lit("ok"), F.col("n_kept")).otherwise(F.lit(0)).cast("bigint")
    return joined.select("image_path", "log_rows", status.alias("status"), error.alias("error"),
                         n_items.alias("n_items"))


def isolate_failures(meal_log: DataFrame, photo_runs: DataFrame, detections: DataFrame,
                     nutrition: DataFrame, model: str = DEFAULT_MODEL,
                     threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per logged photo: status ('ok', 'empty', 'error') and the error text."""
    return _photo_outcome_rows(meal_log, photo_runs, detections, nutrition, model, threshold).select(
        "image_path", "status", "error")


def photo_outcomes(meal_log: DataFrame, photo_runs: DataFrame, detections: DataFrame,
                   nutrition: DataFrame, model: str = DEFAULT_MODEL,
                   threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per logged photo: status, item count and the picture to show.

    The annotated picture is shown when the photo has items, else the
    original photo.
    """
    rows = _photo_outcome_rows(meal_log, photo_runs, detections, nutrition, model, threshold)
    shown = F.when(F.col("n_items") > 0, annotated_path("image_path")).otherwise(F.col("image_path"))
    return rows.select("image_path", "status", "n_items", shown.alias("shown_path"))


def compare_models(meal_log: DataFrame, photo_runs: DataFrame, detections: DataFrame,
                   nutrition: DataFrame, models: Iterable[str] | None = None,
                   threshold: float = DEFAULT_THRESHOLD, plate_cm: float = DEFAULT_PLATE_CM) -> DataFrame:
    """Each logged photo under each model that ran on it, side by side.

    status, number of items and their exact calorie total at ``plate_cm``.
    """
    photos = meal_log.select("image_path").distinct()
    runs = run_status(photo_runs, models).join(photos, ["image_path"], "left_semi")
    stats = detection_stats(detections, nutrition, models, threshold, plate_cm)
    joined = runs.join(stats, ["image_path", "model_name"], "left")
    status = _status(F.lit(True), F.col("run_status"), F.col("n_kept"), F.col("n_unknown"))
    ok = status == F.lit("ok")
    return joined.select(
        "image_path", "model_name", status.alias("status"),
        F.when(ok, F.col("n_kept")).otherwise(F.lit(0)).cast("bigint").alias("n_items"),
        F.when(ok, exact_sum_tenths_scalar(F.col("cal_tenths"))).otherwise(F.lit(0.0)).alias("total_calories"),
    )


def exact_sum_tenths_scalar(n):
    """A tenths count (bigint) as the double nearest its decimal value."""
    return F.coalesce(n, F.lit(0)) / F.lit(10.0)


def photos_to_infer(meal_log: DataFrame, photo_runs: DataFrame, photo_files: DataFrame,
                    model: str = DEFAULT_MODEL) -> DataFrame:
    """Logged photos with no stored run for the model: the inference work list.

    ``in_store`` tells whether the photo store lists the file; ``log_rows``
    counts the meals that wait on it.
    """
    photos = logged_photos(meal_log)
    runs = for_models(photo_runs, model).select("image_path")
    pending = photos.join(runs, ["image_path"], "left_anti")
    store = photo_files.select(F.col("path").alias("image_path"), F.lit(True).alias("_listed"))
    return (pending.join(store, ["image_path"], "left")
            .select("image_path", F.coalesce(F.col("_listed"), F.lit(False)).alias("in_store"), "log_rows"))

