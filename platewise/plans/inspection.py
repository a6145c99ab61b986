"""Jobs that expose one step of the nutrition chain, or check an input table.

They make each rule visible on the real tables: how outlines snap, how areas
and plates are read, how classes resolve, which rows and photos are unusable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.nutrition import DEFAULT_PLATE_CM, default_plate as _default_plate
from platewise.functions.text import annotated_path as _annotated, id_text, join_ingredients as _join
from platewise.functions.text import storage_text
from platewise.operators import catalog as catalog_ops
from platewise.operators import detections as det_ops
from platewise.operators import outcomes, quality
from platewise.plans import sql_text as _q
from platewise.plans.context import Tables
from platewise.schemas import CATALOG_MEASURES
from platewise.session import work_dir

DEFAULT_MODEL = det_ops.DEFAULT_MODEL
DEFAULT_THRESHOLD = det_ops.DEFAULT_THRESHOLD


def snap_polygon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct detection's outline truncated to whole pixels."""
    return det_ops.snapped_outlines(Tables(spark, tables_dir).detections)


def polygon_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct detection's shoelace area in px²."""
    return det_ops.outline_areas(Tables(spark, tables_dir).detections)


def filter_confidence(spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Detections strictly above the confidence threshold."""
    return det_ops.filter_confidence(Tables(spark, tables_dir).detections, threshold)


def default_plate(spark: SparkSession, tables_dir: str, default: float = DEFAULT_PLATE_CM) -> DataFrame:
    """Effective plate diameter per log row."""
    log = Tables(spark, tables_dir).meal_log
    return log.select("image_id", "image_path", "plate_diameter_cm",
                      _default_plate("plate_diameter_cm", default).alias("plate_cm"))


def explode_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored detections nested per run, then one row per array element."""
    t = Tables(spark, tables_dir)
    return det_ops.explode_items(det_ops.detections_by_photo(t.photo_runs, t.detections))


def resolve_class_names(spark: SparkSession, tables_dir: str, model: str = DEFAULT_MODEL,
                        threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Kept detections with their class name; photos with unknown ids removed."""
    t = Tables(spark, tables_dir)
    return det_ops.resolve_class_names(t.detections, t.class_names, model, threshold)


def lookup_nutrition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct class name with the catalog row it resolves to."""
    t = Tables(spark, tables_dir)
    return catalog_ops.lookup_nutrition(t.class_names, t.catalog)


def catalog_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class names that take the catalog's default values."""
    t = Tables(spark, tables_dir)
    return catalog_ops.catalog_misses(t.class_names, t.catalog)


def unknown_class_ids(spark: SparkSession, tables_dir: str, model: str = DEFAULT_MODEL,
                      threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Photos dropped because of a class id missing from the model's names."""
    t = Tables(spark, tables_dir)
    return det_ops.unknown_class_ids(t.detections, t.class_names, model, threshold)


def validate_detections(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Each distinct detection with its first problem; bad ones appended to a quarantine folder."""
    t = Tables(spark, tables_dir)
    flagged = det_ops.validate_detections(t.detections, t.class_names)
    target = quarantine or work_dir(spark, "quarantine-detections")
    flagged.where(F.col("problem").isNotNull()).write.mode("append").parquet(target)
    return flagged


def validate_meals(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Each log row with the upload-form rule it breaks; rejects appended to a quarantine folder."""
    flagged = quality.flag_meals(Tables(spark, tables_dir).meal_log)
    target = quarantine or work_dir(spark, "quarantine-meals")
    flagged.where(F.col("reject_reason").isNotNull()).write.mode("append").parquet(target)
    return flagged


def annotation_overlay(spark: SparkSession, tables_dir: str, model: str = DEFAULT_MODEL,
                       threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The overlay table (label, confidence, outline, box per shown region), stored as Parquet.

    Each run writes a new table under the checkpoint root and returns it.
    """
    t = Tables(spark, tables_dir)
    overlay = det_ops.annotation_overlay(t.detections, t.class_names, model, threshold)
    target = work_dir(spark, "annotation-overlay")
    overlay.write.mode("append").parquet(target)
    return spark.read.schema(overlay.schema).parquet(target)


def image_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meal ids used by more than one log row."""
    return quality.image_id_collisions(Tables(spark, tables_dir).meal_log)


def annotated_path_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annotated paths shared by different source photos."""
    return quality.annotated_path_collisions(Tables(spark, tables_dir).meal_log)


def annotated_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annotated-image path of each distinct logged photo."""
    photos = Tables(spark, tables_dir).meal_log.select("image_path").distinct()
    return photos.select("image_path", _annotated("image_path").alias("annotated_path"))


def format_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log timestamps as storage text and as id text."""
    log = Tables(spark, tables_dir).meal_log
    return log.select("image_id", "timestamp", storage_text("timestamp").alias("ts_text"),
                      id_text("timestamp").alias("id_text"))


def join_ingredients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each food's ingredient list as comma-separated text."""
    catalog = Tables(spark, tables_dir).read("food_catalog")
    return catalog.select("food_key", _join("ingredients").alias("ingredients_text"))


def load_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The checked, normalised food catalog."""
    return Tables(spark, tables_dir).catalog


def isolate_failures(spark: SparkSession, tables_dir: str, model: str = DEFAULT_MODEL,
                     threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per logged photo: inference status and error text."""
    t = Tables(spark, tables_dir)
    return outcomes.isolate_failures(t.meal_log, t.photo_runs, t.detections, t.nutrition, model, threshold)


def photo_outcomes(spark: SparkSession, tables_dir: str, model: str = DEFAULT_MODEL,
                   threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per logged photo: status, item count and the picture to show."""
    t = Tables(spark, tables_dir)
    return outcomes.photo_outcomes(t.meal_log, t.photo_runs, t.detections, t.nutrition, model, threshold)


def photos_to_infer(spark: SparkSession, tables_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Logged photos with no stored run for the model yet."""
    t = Tables(spark, tables_dir)
    return outcomes.photos_to_infer(t.meal_log, t.photo_runs, t.photo_files, model)


# --- DuckDB statements stating what these jobs return --------------------------------------

_DISTINCT_DETECTIONS = "SELECT DISTINCT ON (image_path, model_name, det_idx) * FROM detections"

SNAP_POLYGON_SQL = f"""
SELECT image_path, model_name, det_idx,
       list_transform(polygon, lambda v: {{'x': trunc(v.x)::BIGINT, 'y': trunc(v.y)::BIGINT}}) AS polygon
FROM ({_DISTINCT_DETECTIONS})
"""

POLYGON_AREA_SQL = f"""
SELECT image_path, model_name, det_idx, {_q.polygon_area('polygon')} AS area_px
FROM ({_DISTINCT_DETECTIONS})
"""

FILTER_CONFIDENCE_SQL = "SELECT * FROM detections WHERE confidence > 0.25"

DEFAULT_PLATE_SQL = f"SELECT image_id, image_path, plate_diameter_cm, {_q.plate()} AS plate_cm FROM meal_log"

EXPLODE_ITEMS_SQL = f"""
SELECT r.image_path, r.model_name,
       CAST(row_number() OVER (PARTITION BY r.image_path, r.model_name ORDER BY d.det_idx) - 1 AS INTEGER) AS pos,
       d.det_idx, d.class_id, d.confidence, d.polygon
FROM (SELECT DISTINCT image_path, model_name FROM photo_runs) r
JOIN ({_DISTINCT_DETECTIONS}) d ON d.image_path = r.image_path AND d.model_name = r.model_name
"""

_KEPT = f"""
kept AS (SELECT * FROM ({_DISTINCT_DETECTIONS}) WHERE model_name = 'best_1' AND confidence > 0.25),
named AS (
  SELECT k.*, n.food_item, n.class_id IS NOT NULL AS known
  FROM kept k LEFT JOIN (SELECT DISTINCT model_name, class_id, food_item FROM class_names) n
    ON n.model_name = k.model_name AND n.class_id = k.class_id
)"""

RESOLVE_CLASS_NAMES_SQL = f"""
WITH {_KEPT}
SELECT image_path, model_name, det_idx, class_id, food_item FROM named a
WHERE NOT EXISTS (SELECT 1 FROM named b WHERE b.image_path = a.image_path AND NOT b.known)
"""

UNKNOWN_CLASS_IDS_SQL = f"""
WITH {_KEPT}
SELECT image_path, count(*) AS n_kept, count(*) FILTER (WHERE NOT known) AS n_unknown,
       list_sort(list_distinct(list(class_id) FILTER (WHERE NOT known))) AS class_ids
FROM named GROUP BY image_path HAVING count(*) FILTER (WHERE NOT known) > 0
"""

_CATALOG_VALUES = ", ".join(
    f"CASE WHEN c.food_key IS NOT NULL THEN coalesce(c.{v}, 0.0) ELSE coalesce(d.{v}, 0.0) END AS {v}"
    for v in ["density"] + CATALOG_MEASURES)

LOOKUP_NUTRITION_SQL = f"""
SELECT n.food_item, coalesce(c.food_key, 'default') AS food_key, c.food_key IS NOT NULL AS catalog_hit,
       {_CATALOG_VALUES}
FROM (SELECT DISTINCT food_item FROM class_names) n
LEFT JOIN food_catalog c ON c.food_key = lower(n.food_item)
LEFT JOIN food_catalog d ON d.food_key = 'default'
"""

CATALOG_MISSES_SQL = """
SELECT model_name, class_id, food_item FROM class_names n
WHERE NOT EXISTS (SELECT 1 FROM food_catalog c WHERE c.food_key = lower(n.food_item))
"""

VALIDATE_DETECTIONS_SQL = """
WITH counted AS (
  SELECT image_path, model_name, det_idx, any_value(class_id) AS class_id, any_value(confidence) AS confidence,
         bool_or(polygon IS NULL) AS null_polygon, any_value(len(polygon)) AS n_vertices, count(*) AS n_copies
  FROM detections GROUP BY image_path, model_name, det_idx
)
SELECT c.image_path, c.model_name, c.det_idx, c.class_id, c.n_copies,
  CASE WHEN c.null_polygon THEN 'null_polygon'
       WHEN c.n_vertices < 3 THEN 'short_polygon'
       WHEN c.confidence IS NULL THEN 'null_confidence'
       WHEN isnan(c.confidence) OR c.confidence < 0 OR c.confidence > 1 THEN 'confidence_out_of_range'
       WHEN n.class_id IS NULL THEN 'unknown_class' END AS problem
FROM counted c
LEFT JOIN (SELECT DISTINCT model_name, class_id FROM class_names) n
  ON n.model_name = c.model_name AND n.class_id = c.class_id
"""

VALIDATE_MEALS_SQL = """
SELECT image_id, user_id, "timestamp", image_path, plate_diameter_cm,
  CASE WHEN plate_diameter_cm IS NOT NULL AND (isnan(plate_diameter_cm) OR plate_diameter_cm < 10
            OR plate_diameter_cm > 50) THEN 'plate_out_of_range'
       WHEN NOT (coalesce(lower(image_path), '') LIKE '%.png' OR coalesce(lower(image_path), '') LIKE '%.jpg'
            OR coalesce(lower(image_path), '') LIKE '%.jpeg') THEN 'unsupported_type' END AS reject_reason
FROM meal_log
"""

ANNOTATION_OVERLAY_SQL = f"""
SELECT d.image_path, d.det_idx, 'data/annotated/annotated_' || split_part(d.image_path, '/', -1) AS annotated_path,
       n.food_item, d.confidence,
       CASE WHEN len(d.polygon) > 0 THEN list_min(list_transform(d.polygon, lambda v: v.x)) END AS box_x_min,
       CASE WHEN len(d.polygon) > 0 THEN list_min(list_transform(d.polygon, lambda v: v.y)) END AS box_y_min,
       CASE WHEN len(d.polygon) > 0 THEN list_max(list_transform(d.polygon, lambda v: v.x)) END AS box_x_max,
       CASE WHEN len(d.polygon) > 0 THEN list_max(list_transform(d.polygon, lambda v: v.y)) END AS box_y_max,
       d.polygon
FROM ({_DISTINCT_DETECTIONS}) d
LEFT JOIN (SELECT DISTINCT model_name, class_id, food_item FROM class_names) n
  ON n.model_name = d.model_name AND n.class_id = d.class_id
WHERE d.model_name = 'best_1' AND d.confidence > 0.25
"""

IMAGE_ID_COLLISIONS_SQL = """
WITH rows AS (
  SELECT image_id, user_id, "timestamp", image_path, plate_diameter_cm, count(*) AS copies
  FROM meal_log GROUP BY ALL
)
SELECT image_id, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_distinct_rows,
       count(DISTINCT image_path) AS n_paths, count(DISTINCT user_id) AS n_users
FROM rows GROUP BY image_id HAVING sum(copies) >= 2
"""

ANNOTATED_PATH_COLLISIONS_SQL = """
SELECT 'data/annotated/annotated_' || split_part(image_path, '/', -1) AS annotated_path,
       count(*) AS n_sources, list_sort(list(image_path)) AS source_paths
FROM (SELECT DISTINCT image_path FROM meal_log WHERE image_path IS NOT NULL)
GROUP BY 1 HAVING count(*) >= 2
"""

ANNOTATED_PATH_SQL = """
SELECT image_path, 'data/annotated/annotated_' || split_part(image_path, '/', -1) AS annotated_path
FROM (SELECT DISTINCT image_path FROM meal_log)
"""

FORMAT_TIMESTAMPS_SQL = """
SELECT image_id, "timestamp", strftime("timestamp", '%Y-%m-%d %H:%M:%S') AS ts_text,
       strftime("timestamp", '%Y%m%d_%H%M%S') AS id_text
FROM meal_log
"""

JOIN_INGREDIENTS_SQL = """
SELECT food_key, coalesce(array_to_string(ingredients, ', '), '') AS ingredients_text FROM food_catalog
"""

LOAD_CATALOG_SQL = """
SELECT food_key, density, coalesce(cal_100g, 0.0), coalesce(protein, 0.0), coalesce(fat, 0.0),
       coalesce(carbs, 0.0), coalesce(sugars, 0.0), coalesce(cholesterol, 0.0), coalesce(dietary_fiber, 0.0),
       coalesce(nutrition_density, 0.0), coalesce(ingredients, []::VARCHAR[])
FROM food_catalog
"""

_PHOTO_STATUS = """
photos AS (SELECT image_path, count(*) AS log_rows FROM meal_log GROUP BY image_path),
runs AS (SELECT image_path, any_value(status) AS run_status, any_value(error) AS run_error
         FROM photo_runs WHERE model_name = 'best_1' GROUP BY image_path),
stats AS (SELECT image_path, count(*) AS n_kept, count(*) FILTER (WHERE NOT known) AS n_unknown
          FROM named GROUP BY image_path),
outcome AS (
  SELECT p.image_path, p.log_rows, r.run_status, r.run_error, coalesce(s.n_kept, 0) AS n_kept,
    CASE WHEN r.run_status IS NULL OR r.run_status = 'error' OR coalesce(s.n_unknown, 0) > 0 THEN 'error'
         WHEN coalesce(s.n_kept, 0) > 0 THEN 'ok' ELSE 'empty' END AS status
  FROM photos p LEFT JOIN runs r USING (image_path) LEFT JOIN stats s USING (image_path)
)"""

PHOTO_OUTCOMES_SQL = f"""
WITH {_KEPT}, {_PHOTO_STATUS}
SELECT image_path, status, CASE WHEN status = 'ok' THEN n_kept ELSE 0 END AS n_items,
       CASE WHEN status = 'ok' AND n_kept > 0
            THEN 'data/annotated/annotated_' || split_part(image_path, '/', -1) ELSE image_path END AS shown_path
FROM outcome
"""

PHOTOS_TO_INFER_SQL = """
SELECT p.image_path, EXISTS (SELECT 1 FROM photo_files f WHERE f.path = p.image_path) AS in_store, p.log_rows
FROM (SELECT image_path, count(*) AS log_rows FROM meal_log GROUP BY image_path) p
WHERE NOT EXISTS (SELECT 1 FROM photo_runs r WHERE r.model_name = 'best_1' AND r.image_path = p.image_path)
"""

ISOLATE_FAILURES_SQL = f"""
WITH {_KEPT},
photos AS (SELECT DISTINCT image_path FROM meal_log),
runs AS (SELECT image_path, any_value(status) AS run_status, any_value(error) AS run_error
         FROM photo_runs WHERE model_name = 'best_1' GROUP BY image_path),
stats AS (SELECT image_path, count(*) AS n_kept, count(*) FILTER (WHERE NOT known) AS n_unknown,
                 list_sort(list_distinct(list(class_id) FILTER (WHERE NOT known))) AS unknown_ids
          FROM named GROUP BY image_path)
SELECT p.image_path,
  CASE WHEN r.run_status IS NULL OR r.run_status = 'error' OR coalesce(s.n_unknown, 0) > 0 THEN 'error'
       WHEN coalesce(s.n_kept, 0) > 0 THEN 'ok' ELSE 'empty' END AS status,
  CASE WHEN r.run_status IS NULL THEN 'no inference run for model best_1'
       WHEN r.run_status = 'error' THEN coalesce(r.run_error, 'inference failed')
       WHEN coalesce(s.n_unknown, 0) > 0 THEN 'unknown class id(s): ' || array_to_string(s.unknown_ids, ', ')
  END AS error
FROM photos p LEFT JOIN runs r USING (image_path) LEFT JOIN stats s USING (image_path)
"""
