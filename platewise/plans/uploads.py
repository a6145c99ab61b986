"""From uploaded photos to the dashboard in one run."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from platewise.functions.nutrition import DEFAULT_PLATE_CM
from platewise.operators import reports
from platewise.operators.detections import DEFAULT_MODEL, DEFAULT_THRESHOLD, for_models
from platewise.operators.inference import detection_rows, run_rows, segment_photos
from platewise.operators.masks import mask_model
from platewise.plans.batch import store_run
from platewise.plans.context import Tables
from platewise.plans.photos import DEFAULT_FOLDER, DEFAULT_USER, register_photos_job
from platewise.schemas import DETECTIONS, PHOTO_RUNS
from platewise.session import work_dir
from platewise.sources.meal_log import read_meal_log


@dataclass(frozen=True)
class Dashboard:
    """What the dashboard shows of one model's stored items."""

    registered: DataFrame
    headline: DataFrame
    calories_by_food: DataFrame
    gallery: DataFrame


def kept_rows(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Rows that earlier runs left in ``folder``; none if there was no run."""
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def segment_new_photos(t: Tables, log: DataFrame, runs_dir: str, model_factory, model: str) -> None:
    """Segment the logged photos without a run for ``model`` and add their runs and detections to ``runs_dir``.

    Runs are written after their detections, so a run that is there is complete; if a crash comes between the
    two, the photo is segmented again and its detections, which are equal, count once.
    """
    done = for_models(t.photo_runs, model).select("image_path").union(
        for_models(kept_rows(t.spark, f"{runs_dir}/photo_runs", PHOTO_RUNS), model).select("image_path"))
    pending = log.select("image_path").distinct().join(done, ["image_path"], "left_anti")
    staging = work_dir(t.spark, "segmented")
    segment_photos(pending, model_factory, model, contents=t.photo_contents).write.mode("append").parquet(staging)
    segmented = t.spark.read.parquet(staging)
    detection_rows(segmented).write.mode("append").parquet(f"{runs_dir}/detections")
    run_rows(segmented).write.mode("append").parquet(f"{runs_dir}/photo_runs")


def all_detections(t: Tables, runs_dir: str, model: str) -> DataFrame:
    """Detections of ``model``: the stored ones of photos it ran on without an error, and those kept in ``runs_dir``."""
    runs = for_models(t.photo_runs, model)
    stored = for_models(t.detections, model).join(runs.where("status <> 'error'"), ["image_path"], "left_semi")
    kept = for_models(kept_rows(t.spark, f"{runs_dir}/detections", DETECTIONS), model)
    return stored.unionByName(kept.join(runs, ["image_path"], "left_anti"))


def upload_to_dashboard(spark: SparkSession, tables_dir: str, log_dir: str, runs_dir: str, store: str,
                        folder: str = DEFAULT_FOLDER, user_id: str = DEFAULT_USER, plate: float = DEFAULT_PLATE_CM,
                        model: str = DEFAULT_MODEL, model_factory=mask_model,
                        threshold: float = DEFAULT_THRESHOLD) -> Dashboard:
    """Register a folder's new photos, turn the whole log into stored items and read the dashboard from them.

    New photos go to the CSV log in ``log_dir``.  Photos that the model ran on before use their stored detections; all
    others are segmented, and their runs and detections stay in ``runs_dir`` for later.  The items replace the model's
    rows in ``store``, where photos dropped for unknown classes are recorded too.  A second run finds nothing new to
    register or to segment and gives the same figures.
    """
    t = Tables(spark, tables_dir)
    registered = register_photos_job(spark, t.photo_files, log_dir, folder, user_id, plate)
    log = read_meal_log(spark, log_dir)
    segment_new_photos(t, log, runs_dir, model_factory, model)
    items = store_run(t, log, all_detections(t, runs_dir, model), store, model, threshold=threshold)
    return Dashboard(registered, reports.dashboard_headline(items), reports.calories_by_food(items),
                     reports.gallery_items(items))
