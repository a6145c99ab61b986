"""Jobs over a folder of photos: listing, instant analysis and registration in the log."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.nutrition import DEFAULT_PLATE_CM
from platewise.functions.text import annotated_path
from platewise.operators.detections import DEFAULT_MODEL, DEFAULT_THRESHOLD, explode_sets, photo_detection_sets
from platewise.operators.inference import detection_rows, run_rows, segment_photos
from platewise.operators.masks import mask_model
from platewise.operators.items import add_item_measures
from platewise.operators.outcomes import photos_to_infer
from platewise.plans import sql_text as _q
from platewise.plans.context import Tables
from platewise.schemas import ITEM_MEASURES, MEAL_LOG
from platewise.session import work_dir
from platewise.sources import meal_log as log_io
from platewise.sources import photos as photo_io

#: Folder used when none is given.
DEFAULT_FOLDER = "data/images/station_00"
DEFAULT_USER = "USER_GUEST"


def scan_photos(spark: SparkSession, tables_dir: str, folder: str = DEFAULT_FOLDER) -> DataFrame:
    """The folder's png/jpg/jpeg files from the photo-store listing, no recursion."""
    return photo_io.scan_photos(Tables(spark, tables_dir).photo_files, folder)


def analyze_photos(spark: SparkSession, tables_dir: str, folder: str = DEFAULT_FOLDER,
                   plate: float = DEFAULT_PLATE_CM, model: str = DEFAULT_MODEL,
                   threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Item breakdown of every photo in a folder at one shared plate diameter.

    Uses the stored detections; writes nothing and touches no log.  A plate of
    0 or NaN reads as 26 cm.
    """
    if plate is None or (isinstance(plate, float) and math.isnan(plate)) or plate == 0:
        plate = DEFAULT_PLATE_CM
    t = Tables(spark, tables_dir)
    photos = photo_io.scan_photos(t.photo_files, folder).select(F.col("path").alias("image_path"))
    joined = photos.join(t.photo_sets(model, threshold), ["image_path"], "inner")
    rows = add_item_measures(explode_sets(joined, t.nutrition).withColumn("plate_cm", F.lit(float(plate))))
    return rows.select(
        F.col("image_path").alias("source_path"),
        annotated_path("image_path").alias("image_path"),
        "det_idx", "food_item",
        *ITEM_MEASURES,
        "ingredients", "catalog_hit",
    )


def analyze_folder_with_model(spark: SparkSession, tables_dir: str, folder: str, model_factory,
                              plate: float = DEFAULT_PLATE_CM, model: str = DEFAULT_MODEL,
                              threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Instant analysis of a real folder of photos with a segmentation model.

    The folder's png/jpg/jpeg files are listed (no recursion), each photo is
    segmented once -- the model output is stored in a fresh folder under the
    checkpoint root before it is read, so inference never repeats -- and every photo gets its item
    breakdown at the shared plate diameter.  Nothing is written to the log or
    the item table.  ``tables_dir`` supplies the class names and catalog.
    """
    if plate is None or (isinstance(plate, float) and math.isnan(plate)) or plate == 0:
        plate = DEFAULT_PLATE_CM
    t = Tables(spark, tables_dir)
    target = work_dir(spark, "analyze-folder")
    photos = photo_io.list_folder(spark, folder, with_content=True).select(
        F.col("path").alias("image_path"), "content")
    detection_rows(segment_photos(photos, model_factory, model)).write.mode("append").parquet(target)
    sets = photo_detection_sets(spark.read.parquet(target), t.nutrition, model, threshold)
    rows = add_item_measures(explode_sets(sets, t.nutrition).withColumn("plate_cm", F.lit(float(plate))))
    return rows.select(
        F.col("image_path").alias("source_path"),
        annotated_path("image_path").alias("image_path"),
        "det_idx", "food_item", *ITEM_MEASURES, "ingredients", "catalog_hit",
    )


def register_photos_job(spark: SparkSession, photo_files: DataFrame, log_dir: str,
                        folder: str = DEFAULT_FOLDER, user_id: str = DEFAULT_USER,
                        plate: float = DEFAULT_PLATE_CM) -> DataFrame:
    """Give each new photo of the folder an id and append its log row.

    New means: no log row has its exact path.  The rows are first written to
    a staging table, then appended to the CSV log as new files; the staged
    rows are returned, so reading the result later does not see them as
    already registered.  Running again right after adds nothing.
    """
    rows = photo_io.new_log_rows(photo_files, log_io.read_meal_log(spark, log_dir), folder, user_id, plate)
    target = work_dir(spark, "registered-photos")
    rows.write.mode("append").parquet(target)
    staged = spark.read.schema(MEAL_LOG).parquet(target)
    log_io.append_meal_log(staged, log_dir)
    return staged


# --- DuckDB statements stating what these jobs return --------------------------------------

_IN_FOLDER = f"""
SELECT * FROM photo_files
WHERE starts_with(path, '{DEFAULT_FOLDER}/')
  AND position('/' IN substr(path, {len(DEFAULT_FOLDER) + 2})) = 0
  AND (lower(path) LIKE '%.png' OR lower(path) LIKE '%.jpg' OR lower(path) LIKE '%.jpeg')
"""

SCAN_PHOTOS_SQL = f"""
SELECT path, split_part(path, '/', -1) AS name, length, modification_time FROM ({_IN_FOLDER})
"""

_MEASURES = ",\n  ".join(f"{_q.round1(expr)} AS {name}" for name, expr in _q.MEASURE_SQL.items())

ANALYZE_PHOTOS_SQL = f"""
WITH {_q.kept_items()},
photos AS (SELECT path FROM ({_IN_FOLDER})),
joined AS (SELECT k.*, {_q.weight('k.area_px', '26.0::DOUBLE', 'k.density')} AS weight
           FROM photos p JOIN kept_items k ON k.image_path = p.path)
SELECT image_path AS source_path, 'data/annotated/annotated_' || split_part(image_path, '/', -1) AS image_path,
       det_idx, food_item, {_MEASURES}, ingredients, catalog_hit
FROM joined
"""


def infer_pending_photos(spark: SparkSession, tables_dir: str, model_factory, output: str,
                         model: str = DEFAULT_MODEL, runs: DataFrame | None = None,
                         num_partitions: int | None = None, contents: DataFrame | None = None) -> DataFrame:
    """Segment the logged photos that have no inference run for ``model`` yet.

    Runs already stored (``runs``, by default the folder's ``photo_runs``) are
    skipped, so each photo is processed once per model.  The new runs and
    detections are appended under ``output`` (``photo_runs`` and
    ``detections`` sub-folders, in the layouts of those tables); the new runs
    are returned, read back from storage.  ``contents`` holds the photos' bytes, see ``segment_photos``.
    """
    t = Tables(spark, tables_dir)
    stored = t.photo_runs if runs is None else runs
    pending = photos_to_infer(t.meal_log, stored, t.photo_files, model).select("image_path")
    batch_dir = work_dir(spark, "inference-batch")
    segmented = segment_photos(pending, model_factory, model, num_partitions=num_partitions, contents=contents)
    segmented.write.mode("append").parquet(batch_dir)
    segmented = spark.read.parquet(batch_dir)
    new_runs = run_rows(segmented)
    new_runs.write.mode("append").parquet(f"{output}/photo_runs")
    detection_rows(segmented).write.mode("append").parquet(f"{output}/detections")
    return spark.read.parquet(batch_dir).select("image_path", "model_name", "status", "error")


def infer_pending_pictures(spark: SparkSession, tables_dir: str, output: str | None = None,
                           model: str = DEFAULT_MODEL, model_factory=mask_model) -> DataFrame:
    """``infer_pending_photos`` over the pictures of the ``photo_bytes`` table; by default into a new folder."""
    return infer_pending_photos(spark, tables_dir, model_factory, output or work_dir(spark, "inference"), model,
                                contents=Tables(spark, tables_dir).photo_contents)


def segment_logged_photos(spark: SparkSession, tables_dir: str, model_factory=mask_model,
                          model: str = DEFAULT_MODEL) -> DataFrame:
    """Segment every distinct logged photo from the pictures of the ``photo_bytes`` table; nothing is stored."""
    t = Tables(spark, tables_dir)
    return segment_photos(t.meal_log, model_factory, model, contents=t.photo_contents)
