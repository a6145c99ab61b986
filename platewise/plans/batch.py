"""Batch jobs from the meal log and stored detections.

``estimate_nutrition`` is the main job: meal log -> item table.  The others
expose its intermediate steps or report on its result without materialising
it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.geometry import PLATE_PIXELS, PORTION_HEIGHT_CM, calibrate_area as _calibrate
from platewise.functions.geometry import estimate_volume as _volume
from platewise.functions.geometry import polygon_area
from platewise.functions.nutrition import default_plate, scale_nutrients as _scale
from platewise.operators import agreement, reports, rollups, sweep
from platewise.operators import items as item_ops
from platewise.operators.detections import DEFAULT_MODEL, DEFAULT_THRESHOLD, MODELS, explode_sets, for_models
from platewise.operators.detections import photo_detection_sets, unknown_class_ids
from platewise.operators.inference import detection_rows, run_rows, segment_photos
from platewise.operators.masks import mask_model
from platewise.operators.outcomes import compare_models as _compare
from platewise.operators.skew import hot_key_join
from platewise.plans import sql_text as _q
from platewise.plans.context import Tables
from platewise.schemas import NUTRIENT_SOURCES
from platewise.session import work_dir
from platewise.sources import item_store
from platewise.sources.meal_log import read_meal_log


def build_items(spark: SparkSession, tables_dir: str, model: str = DEFAULT_MODEL,
                threshold: float = DEFAULT_THRESHOLD, skew: dict | None = None) -> DataFrame:
    """The item rows for the whole log and one model, without storing them."""
    t = Tables(spark, tables_dir)
    return item_ops.items_for_log(t.meal_log, t.photo_sets(model, threshold), t.nutrition, skew)


def estimate_nutrition(spark: SparkSession, tables_dir: str, model: str = DEFAULT_MODEL,
                       store: str | None = None, mode: str = "replace",
                       threshold: float = DEFAULT_THRESHOLD, skew: dict | None = None,
                       log_dir: str | None = None) -> DataFrame:
    """Meal log -> item table for one model, stored as Parquet by model_name.

    The log is the ``meal_log`` table, or the CSV files in ``log_dir`` (where
    ``register_photos_job`` puts new photos) when that is given.

    ``mode='replace'`` (default) swaps out the model's stored rows and leaves
    other models alone; ``mode='append'`` adds to them.  Photos dropped for an
    unknown class id are recorded beside the table.  Returns the model's
    stored rows read back.  Without ``store`` a fresh folder under the
    session's checkpoint root is used.
    """
    t = Tables(spark, tables_dir)
    log = read_meal_log(spark, log_dir) if log_dir else t.meal_log
    return store_run(t, log, t.detections, store or item_store.default_store(spark), model, mode, threshold, skew)


def store_run(t: Tables, log: DataFrame, detections: DataFrame, store: str, model: str = DEFAULT_MODEL,
              mode: str = "replace", threshold: float = DEFAULT_THRESHOLD, skew: dict | None = None) -> DataFrame:
    """Store the items of ``log`` by ``detections``, and record its photos dropped for unknown class ids.

    Returns the model's stored rows.
    """
    spark = t.spark
    items = item_ops.items_for_log(log, photo_detection_sets(detections, t.nutrition, model, threshold), t.nutrition, skew)
    dropped = unknown_class_ids(detections, t.class_names, model, threshold).join(
        log.select("image_path").distinct(), ["image_path"], "left_semi")
    if mode == "replace":
        item_store.replace_model_items(items, store, model)
    elif mode == "append":
        item_store.write_items(items, store)
    else:
        raise ValueError(f"mode must be 'replace' or 'append', not {mode!r}")
    item_store.record_dropped_photos(dropped, store, model, "append" if mode == "append" else "overwrite")
    return item_store.read_items(spark, store).where(F.col("model_name") == F.lit(model))


def calories_by_food_from_log(spark: SparkSession, tables_dir: str, model: str = DEFAULT_MODEL,
                              threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Total calories per detected food name over the whole log, end to end."""
    t = Tables(spark, tables_dir)
    return rollups.calories_by_food(item_ops.plate_counts(t.meal_log), t.photo_items(model, threshold))


def flatten_items(spark: SparkSession, tables_dir: str, model: str = DEFAULT_MODEL,
                  skew: dict | None = None) -> DataFrame:
    """The item rows in the original 15-column layout."""
    return item_ops.flatten_items(build_items(spark, tables_dir, model, skew=skew))


def headline_by_model(spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_THRESHOLD,
                      skew: dict | None = None) -> DataFrame:
    """Dashboard figures for each model, computed from that model's items only."""
    t = Tables(spark, tables_dir)
    return rollups.headline_by_model(spark, t.meal_log, t.photo_items(list(MODELS), threshold), MODELS, skew)


def compare_models(spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Each logged photo under each model that ran on it: status, items, calories at 26 cm."""
    t = Tables(spark, tables_dir)
    return _compare(t.meal_log, t.photo_runs, t.detections, t.nutrition, list(MODELS), threshold)


def items_to_json(spark: SparkSession, tables_dir: str, model: str = DEFAULT_MODEL,
                  threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Each logged (photo, plate) with its items as a JSON array."""
    t = Tables(spark, tables_dir)
    return item_ops.items_to_json(item_ops.plate_counts(t.meal_log), t.photo_items(model, threshold))


def _log_pairs(t: Tables, model: str, skew: dict | None) -> DataFrame:
    dets = for_models(t.detections, model).drop("model_name")
    return item_ops.attach_detections(t.meal_log, dets, skew)


def attach_detections(spark: SparkSession, tables_dir: str, model: str = DEFAULT_MODEL,
                      skew: dict | None = None) -> DataFrame:
    """Every log row paired with each distinct detection of its photo (no confidence filter)."""
    t = Tables(spark, tables_dir)
    return _log_pairs(t, model, skew).select(
        "image_id", "user_id", "timestamp", "image_path", "plate_diameter_cm",
        "det_idx", "class_id", "confidence", "polygon")


def _area_pairs(t: Tables, model: str, plate_px: float, skew: dict | None) -> DataFrame:
    areas = for_models(t.detections, model).select("image_path", "det_idx", polygon_area("polygon").alias("area_px"))
    pairs = item_ops.attach_detections(t.meal_log, areas, skew)
    plate = default_plate("plate_diameter_cm")
    return pairs.select("image_id", "image_path", "det_idx", plate.alias("plate_cm"), "area_px",
                        _calibrate("area_px", plate, plate_px).alias("area_cm2"))


def calibrate_area(spark: SparkSession, tables_dir: str, model: str = DEFAULT_MODEL,
                   plate_px: float = PLATE_PIXELS, skew: dict | None = None) -> DataFrame:
    """Pixel area to cm² per log row and detection, from the plate diameter."""
    return _area_pairs(Tables(spark, tables_dir), model, plate_px, skew)


def estimate_volume(spark: SparkSession, tables_dir: str, model: str = DEFAULT_MODEL,
                    height_cm: float = PORTION_HEIGHT_CM, skew: dict | None = None) -> DataFrame:
    """Portion volume (area times a fixed height) per log row and detection."""
    pairs = _area_pairs(Tables(spark, tables_dir), model, PLATE_PIXELS, skew)
    return pairs.select("image_id", "image_path", "det_idx", "area_cm2",
                        _volume("area_cm2", height_cm).alias("volume_cm3"))


def _kept_pairs(t: Tables, model: str, threshold: float, skew: dict | None) -> DataFrame:
    joined = hot_key_join(t.meal_log.select(*item_ops.LOG_COLUMNS), t.photo_sets(model, threshold),
                          "image_path", "dets", **(skew or {}))
    pairs = explode_sets(joined, t.nutrition)
    plate = default_plate("plate_diameter_cm")
    volume = _volume(_calibrate("area_px", plate))
    return pairs.withColumn("weight_g", volume * F.col("density"))


def estimate_weight(spark: SparkSession, tables_dir: str, model: str = DEFAULT_MODEL,
                    threshold: float = DEFAULT_THRESHOLD, skew: dict | None = None) -> DataFrame:
    """Unrounded weight of each kept portion per log row."""
    pairs = _kept_pairs(Tables(spark, tables_dir), model, threshold, skew)
    return pairs.select("image_id", "image_path", "det_idx", "food_item", "density", "weight_g")


def scale_nutrients(spark: SparkSession, tables_dir: str, model: str = DEFAULT_MODEL,
                    threshold: float = DEFAULT_THRESHOLD, skew: dict | None = None) -> DataFrame:
    """Unrounded nutrients of each kept portion from its weight; the score copied."""
    pairs = _kept_pairs(Tables(spark, tables_dir), model, threshold, skew)
    scaled = _scale("weight_g")
    return pairs.select("image_id", "image_path", "det_idx", "weight_g",
                        *[scaled[c].alias(c) for c in NUTRIENT_SOURCES], "nutrition_density")



# --- DuckDB statements stating what some of these jobs return -------------------------------

_ITEM_SELECT = ",\n  ".join(
    [f"{_q.round1(expr)} AS {name}" for name, expr in _q.MEASURE_SQL.items()])

def items_from_log_sql(model: str = "best_1", log_filter: str = "TRUE") -> str:
    """estimate_nutrition's rows for ``model`` over the log rows matching ``log_filter``."""
    return f"""
WITH {_q.kept_items(model)},
log AS (SELECT image_id, user_id, "timestamp", image_path, {_q.plate()} AS plate_cm FROM meal_log
        WHERE {log_filter}),
joined AS (
  SELECT l.image_id, l.user_id, l."timestamp", l.image_path AS source_path, l.plate_cm, k.*,
         {_q.weight('k.area_px', 'l.plate_cm', 'k.density')} AS weight
  FROM log l JOIN kept_items k ON k.image_path = l.image_path
)
SELECT image_id, user_id, "timestamp",
  'data/annotated/annotated_' || split_part(source_path, '/', -1) AS image_path,
  food_item,
  {_ITEM_SELECT},
  ingredients, '{model}' AS model_name, det_idx, source_path, catalog_hit
FROM joined
"""


#: estimate_nutrition's rows for best_1 (and flatten_items' 15 leading columns).
ITEMS_FROM_LOG_SQL = items_from_log_sql("best_1")

#: calories_by_food_from_log for best_1.
CALORIES_BY_FOOD_FROM_LOG_SQL = f"""
WITH {_q.kept_items()},
log AS (SELECT image_path, {_q.plate()} AS plate_cm FROM meal_log),
joined AS (SELECT k.*, {_q.weight('k.area_px', 'l.plate_cm', 'k.density')} AS weight
           FROM log l JOIN kept_items k ON k.image_path = l.image_path)
SELECT food_item, CAST(sum({_q.tenths(_q.MEASURE_SQL['calories'])}) AS DOUBLE) / 10.0 AS total_calories
FROM joined WHERE food_item IS NOT NULL GROUP BY food_item
"""

_PAIRS = f"""
log AS (SELECT image_id, user_id, "timestamp", image_path, plate_diameter_cm, {_q.plate()} AS plate_cm FROM meal_log),
dets AS (SELECT DISTINCT ON (image_path, det_idx) * FROM detections WHERE model_name = 'best_1'),
pairs AS (SELECT l.*, d.det_idx, d.class_id, d.confidence, d.polygon, {_q.polygon_area('d.polygon')} AS area_px,
                 d.area_scale
          FROM log l JOIN (SELECT *, 1 AS area_scale FROM dets) d ON d.image_path = l.image_path)"""

#: attach_detections for best_1.
ATTACH_DETECTIONS_SQL = f"""
WITH {_PAIRS}
SELECT image_id, user_id, "timestamp", image_path, plate_diameter_cm, det_idx, class_id, confidence, polygon
FROM pairs
"""

_U = "(plate_cm / 500.0::DOUBLE)"

#: calibrate_area for best_1.
CALIBRATE_AREA_SQL = f"""
WITH {_PAIRS}
SELECT image_id, image_path, det_idx, plate_cm, area_px, area_px * ({_U} * {_U}) AS area_cm2 FROM pairs
"""

#: estimate_volume for best_1.
ESTIMATE_VOLUME_SQL = f"""
WITH {_PAIRS}
SELECT image_id, image_path, det_idx, area_px * ({_U} * {_U}) AS area_cm2,
       (area_px * ({_U} * {_U})) * 2.0::DOUBLE AS volume_cm3
FROM pairs
"""

_KEPT_PAIRS = f"""
WITH {_q.kept_items()},
log AS (SELECT image_id, image_path, {_q.plate()} AS plate_cm FROM meal_log),
pairs AS (SELECT l.image_id, l.image_path, k.det_idx, k.food_item, k.density, k.cal_100g, k.protein, k.fat,
                 k.carbs, k.sugars, k.cholesterol, k.dietary_fiber, k.nutrition_density,
                 {_q.weight('k.area_px', 'l.plate_cm', 'k.density')} AS weight_g
          FROM log l JOIN kept_items k ON k.image_path = l.image_path)"""

#: estimate_weight for best_1.
ESTIMATE_WEIGHT_SQL = _KEPT_PAIRS + """
SELECT image_id, image_path, det_idx, food_item, density, weight_g FROM pairs
"""

#: scale_nutrients for best_1.
SCALE_NUTRIENTS_SQL = _KEPT_PAIRS + """
SELECT image_id, image_path, det_idx, weight_g,
       (weight_g / 100.0::DOUBLE) * cal_100g AS calories, (weight_g / 100.0::DOUBLE) * protein AS protein_g,
       (weight_g / 100.0::DOUBLE) * fat AS fat_g, (weight_g / 100.0::DOUBLE) * carbs AS carbs_g,
       (weight_g / 100.0::DOUBLE) * sugars AS sugars_g, (weight_g / 100.0::DOUBLE) * cholesterol AS cholesterol_mg,
       (weight_g / 100.0::DOUBLE) * dietary_fiber AS dietary_fiber_g, nutrition_density
FROM pairs
"""

#: flatten_items for best_1.
FLATTEN_ITEMS_SQL = f"""
SELECT image_id, user_id, "timestamp", image_path, food_item, estimated_weight_g, calories, protein_g, fat_g,
       carbs_g, sugars_g, cholesterol_mg, dietary_fiber_g, nutrition_density, ingredients
FROM ({ITEMS_FROM_LOG_SQL})
"""


def _model_items_sql(model: str) -> str:
    return f"""
    SELECT '{model}' AS model_name, image_id, plate_cm, {_q.tenths(_q.MEASURE_SQL['calories'])} AS cal,
           {_q.tenths(_q.MEASURE_SQL['protein_g'])} AS protein, {_q.tenths(_q.MEASURE_SQL['fat_g'])} AS fat,
           {_q.tenths(_q.MEASURE_SQL['sugars_g'])} AS sugars,
           {_q.tenths(_q.MEASURE_SQL['cholesterol_mg'])} AS cholesterol,
           {_q.tenths(_q.MEASURE_SQL['dietary_fiber_g'])} AS fiber,
           {_q.tenths('nutrition_density')} AS nd
    FROM (
      WITH {_q.kept_items(model)},
      log AS (SELECT image_id, image_path, {_q.plate()} AS plate_cm FROM meal_log)
      SELECT l.image_id, l.plate_cm, k.*, {_q.weight('k.area_px', 'l.plate_cm', 'k.density')} AS weight
      FROM log l JOIN kept_items k ON k.image_path = l.image_path
    )"""


#: headline_by_model over best_1, best_2 and best_3.
HEADLINE_BY_MODEL_SQL = f"""
WITH items AS ({' UNION ALL '.join(_model_items_sql(m) for m in ('best_1', 'best_2', 'best_3'))}),
models AS (SELECT * FROM (VALUES ('best_1'), ('best_2'), ('best_3')) t(model_name)),
agg AS (
  SELECT model_name, count(DISTINCT image_id) AS meal_count,
         CAST(sum(cal) AS DOUBLE) / 10.0 AS total_calories, CAST(sum(protein) AS DOUBLE) / 10.0 AS total_protein_g,
         CAST(sum(fat) AS DOUBLE) / 10.0 AS total_fat_g, CAST(sum(sugars) AS DOUBLE) / 10.0 AS total_sugars_g,
         CAST(sum(cholesterol) AS DOUBLE) / 10.0 AS total_cholesterol_mg,
         CAST(sum(fiber) AS DOUBLE) / 10.0 AS total_fiber_g,
         CAST(sum(nd) AS DOUBLE) / (count(nd) * 10.0) AS avg_nutrition_density
  FROM items GROUP BY model_name
)
SELECT m.model_name, coalesce(meal_count, 0) AS meal_count, coalesce(total_calories, 0.0) AS total_calories,
       coalesce(total_protein_g, 0.0) AS total_protein_g, coalesce(total_fat_g, 0.0) AS total_fat_g,
       coalesce(total_sugars_g, 0.0) AS total_sugars_g, coalesce(total_cholesterol_mg, 0.0) AS total_cholesterol_mg,
       coalesce(total_fiber_g, 0.0) AS total_fiber_g, avg_nutrition_density
FROM models m LEFT JOIN agg USING (model_name)
"""


def _compare_model_sql(model: str) -> str:
    return f"""
    SELECT * FROM (
      WITH kept AS (SELECT DISTINCT ON (image_path, det_idx) image_path, det_idx, class_id, polygon
                    FROM detections WHERE model_name = '{model}' AND confidence > 0.25),
      named AS (SELECT k.*, n.food_item, n.class_id IS NOT NULL AS known FROM kept k
                LEFT JOIN (SELECT DISTINCT class_id, food_item FROM class_names WHERE model_name = '{model}') n
                ON n.class_id = k.class_id),
      priced AS (
        SELECT n.image_path, n.known,
          {_q.tenths(_q.weight(_q.polygon_area('n.polygon'), '26.0::DOUBLE',
                               'CASE WHEN c.food_key IS NOT NULL THEN c.density ELSE d.density END')
                     + ' / 100.0::DOUBLE * CASE WHEN c.food_key IS NOT NULL THEN coalesce(c.cal_100g, 0.0) '
                       'ELSE coalesce(d.cal_100g, 0.0) END')} AS cal
        FROM named n LEFT JOIN food_catalog c ON c.food_key = lower(n.food_item)
        LEFT JOIN food_catalog d ON d.food_key = 'default')
      SELECT '{model}' AS model_name, image_path, count(*) AS n_kept,
             count(*) FILTER (WHERE NOT known) AS n_unknown, sum(cal) AS cal
      FROM priced GROUP BY image_path
    )"""


#: compare_models over best_1, best_2 and best_3.
COMPARE_MODELS_SQL = f"""
WITH stats AS ({' UNION ALL '.join(_compare_model_sql(m) for m in ('best_1', 'best_2', 'best_3'))}),
runs AS (SELECT image_path, model_name, any_value(status) AS run_status FROM photo_runs
         WHERE image_path IN (SELECT image_path FROM meal_log) GROUP BY image_path, model_name),
j AS (
  SELECT r.image_path, r.model_name,
    CASE WHEN r.run_status = 'error' OR coalesce(s.n_unknown, 0) > 0 THEN 'error'
         WHEN coalesce(s.n_kept, 0) > 0 THEN 'ok' ELSE 'empty' END AS status, s.n_kept, s.cal
  FROM runs r LEFT JOIN stats s ON s.image_path = r.image_path AND s.model_name = r.model_name
)
SELECT image_path, model_name, status, CASE WHEN status = 'ok' THEN n_kept ELSE 0 END AS n_items,
       CASE WHEN status = 'ok' THEN CAST(cal AS DOUBLE) / 10.0 ELSE 0.0 END AS total_calories
FROM j
"""


def nutrient_totals_from_log(spark: SparkSession, tables_dir: str, model: str = DEFAULT_MODEL,
                             threshold: float = DEFAULT_THRESHOLD, skew: dict | None = None) -> DataFrame:
    """Meal count and the six exact nutrient totals of the whole log, without an item table."""
    t = Tables(spark, tables_dir)
    return rollups.nutrient_totals_from_log(t.meal_log, t.photo_items(model, threshold), skew)


#: nutrient_totals_from_log for best_1.
NUTRIENT_TOTALS_FROM_LOG_SQL = f"""
WITH items AS ({ITEMS_FROM_LOG_SQL})
SELECT count(DISTINCT image_id) AS meal_count,
       coalesce(CAST(sum({_q.tenths('calories')}) AS DOUBLE) / 10.0, 0.0) AS total_calories,
       coalesce(CAST(sum({_q.tenths('protein_g')}) AS DOUBLE) / 10.0, 0.0) AS total_protein_g,
       coalesce(CAST(sum({_q.tenths('fat_g')}) AS DOUBLE) / 10.0, 0.0) AS total_fat_g,
       coalesce(CAST(sum({_q.tenths('sugars_g')}) AS DOUBLE) / 10.0, 0.0) AS total_sugars_g,
       coalesce(CAST(sum({_q.tenths('cholesterol_mg')}) AS DOUBLE) / 10.0, 0.0) AS total_cholesterol_mg,
       coalesce(CAST(sum({_q.tenths('dietary_fiber_g')}) AS DOUBLE) / 10.0, 0.0) AS total_fiber_g
FROM items
"""


def estimate_nutrition_with_model(spark: SparkSession, tables_dir: str, model_factory, model: str = DEFAULT_MODEL,
                                  threshold: float = DEFAULT_THRESHOLD, detections_out: str | None = None,
                                  num_partitions: int | None = None, skew: dict | None = None,
                                  store: str | None = None, mode: str = "replace",
                                  contents: DataFrame | None = None) -> DataFrame:
    """Meal log -> item rows, running a segmentation model on the logged photos.

    Each distinct logged photo is segmented once and the model output is
    stored in a fresh folder under the checkpoint root before anything else
    reads it, so inference never runs twice for one photo even though the
    item plan uses the detections in more than one branch.  The runs and
    detections are also appended under ``detections_out`` when given.  The
    item rows follow the stored-detections path.  With ``store`` they are stored as
    ``estimate_nutrition`` does, along with the photos dropped for unknown
    classes and those that the model failed on.  ``contents`` holds the photos' bytes, see ``segment_photos``.
    """
    t = Tables(spark, tables_dir)
    staging = work_dir(spark, "segmented")
    segmented = segment_photos(t.meal_log.select("image_path"), model_factory, model,
                               num_partitions=num_partitions, contents=contents)
    segmented.write.mode("append").parquet(staging)
    stored = spark.read.parquet(staging)
    if detections_out:
        run_rows(stored).write.mode("append").parquet(f"{detections_out}/photo_runs")
        detection_rows(stored).write.mode("append").parquet(f"{detections_out}/detections")
    dets = detection_rows(stored)
    if store is None:
        return item_ops.items_for_log(t.meal_log, photo_detection_sets(dets, t.nutrition, model, threshold),
                                      t.nutrition, skew)
    rows = store_run(t, t.meal_log, dets, store, model, mode, threshold, skew)
    item_store.record_failed_photos(stored.where("status = 'error'"), store, model,
                                    "append" if mode == "append" else "overwrite")
    return rows


def photos_to_items(spark: SparkSession, tables_dir: str, model_factory=mask_model, model: str = DEFAULT_MODEL,
                    store: str | None = None, mode: str = "replace") -> DataFrame:
    """From pictures to stored items in one run: segment every logged photo and store its items.

    The pictures come from the ``photo_bytes`` table.  A photo without a readable picture has no items; it is
    recorded with the reason beside the item table.  Returns the model's stored rows; other models' rows stay.
    """
    return estimate_nutrition_with_model(spark, tables_dir, model_factory, model, mode=mode,
                                         store=store or item_store.default_store(spark),
                                         contents=Tables(spark, tables_dir).photo_contents)


def daily_calories_by_user(spark: SparkSession, tables_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Calories per user and logged day over the whole log."""
    return reports.daily_calories_by_user(build_items(spark, tables_dir, model))


def weekly_user_report(spark: SparkSession, tables_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Each user's weeks over the whole log, with the change from the week before."""
    return reports.weekly_user_report(build_items(spark, tables_dir, model))


def confidence_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What confidence thresholds from 0.10 to 0.90 would do to each model's items."""
    t = Tables(spark, tables_dir)
    return sweep.confidence_sweep(t.meal_log, t.detections, t.nutrition)


#: daily_calories_by_user for best_1.
DAILY_CALORIES_BY_USER_SQL = f"""
SELECT lower(regexp_replace(user_id, '^\\s+|\\s+$', '', 'g')) AS user_id, CAST("timestamp" AS DATE) AS day,
       CAST(sum({_q.tenths('calories')}) AS DOUBLE) / 10.0 AS total_calories
FROM ({ITEMS_FROM_LOG_SQL}) GROUP BY ALL
"""


def model_agreement(spark: SparkSession, tables_dir: str, model_a: str = "best_1", model_b: str = "best_2",
                    threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Which names two models give the same food on a photo, and what the second misses."""
    t = Tables(spark, tables_dir)
    return agreement.model_agreement(t.photo_runs, t.detections, t.class_names, model_a, model_b, threshold)


def _shares_sql(model: str) -> str:
    """Kept regions of the photos usable for ``model``, with their box as shares of the photo's width and height."""
    return f"""
    SELECT r.image_path, d.det_idx, lower(n.food_item) AS food,
           list_min([p.x FOR p IN polygon])::DOUBLE / nullif(r.width, 0) AS x0,
           list_max([p.x FOR p IN polygon])::DOUBLE / nullif(r.width, 0) AS x1,
           list_min([p.y FOR p IN polygon])::DOUBLE / nullif(r.height, 0) AS y0,
           list_max([p.y FOR p IN polygon])::DOUBLE / nullif(r.height, 0) AS y1
    FROM (SELECT DISTINCT ON (image_path) * FROM photo_runs WHERE model_name = '{model}') r
    LEFT JOIN (SELECT DISTINCT ON (image_path, det_idx) * FROM detections
               WHERE model_name = '{model}' AND confidence > 0.25) d USING (image_path)
    LEFT JOIN (SELECT DISTINCT class_id, food_item FROM class_names WHERE model_name = '{model}') n USING (class_id)
    WHERE r.status <> 'error'
    QUALIFY NOT bool_or(d.det_idx IS NOT NULL AND n.food_item IS NULL) OVER (PARTITION BY r.image_path)"""


#: model_agreement of best_1 and best_2.
MODEL_AGREEMENT_SQL = f"""
WITH a AS ({_shares_sql('best_1')}), b AS ({_shares_sql('best_2')}),
pairs AS (SELECT a.image_path, a.det_idx, b.det_idx AS partner, b.food,
                 greatest(least(a.x1, b.x1) - greatest(a.x0, b.x0), 0)
                   * greatest(least(a.y1, b.y1) - greatest(a.y0, b.y0), 0) AS common,
                 (a.x1 - a.x0) * (a.y1 - a.y0) + (b.x1 - b.x0) * (b.y1 - b.y0) - common AS together
          FROM a JOIN b USING (image_path) WHERE a.x0 + a.y0 + b.x0 + b.y0 IS NOT NULL),
best AS (SELECT DISTINCT ON (image_path, det_idx) * FROM pairs WHERE together > 0 AND common / together >= 0.5
         ORDER BY image_path, det_idx, common / together DESC, partner)
SELECT a.food AS food_a, best.food AS food_b, count(*) AS n_regions
FROM a LEFT JOIN best USING (image_path, det_idx)
WHERE a.det_idx IS NOT NULL AND a.image_path IN (SELECT image_path FROM b) GROUP BY ALL
"""

#: weekly_user_report for best_1.
WEEKLY_USER_REPORT_SQL = f"""
WITH items AS (SELECT lower(regexp_replace(user_id, '^\\s+|\\s+$', '', 'g')) AS user_id, image_id, food_item,
                      CAST(date_trunc('week', "timestamp") AS DATE) AS week, {_q.tenths('calories')} AS cal,
                      {_q.tenths('nutrition_density')} AS score FROM ({ITEMS_FROM_LOG_SQL})),
weeks AS (SELECT user_id, week, count(DISTINCT image_id) AS n_meals, sum(cal) AS cal,
                 CAST(sum(score) AS DOUBLE) / (count(score) * 10.0) AS score FROM items GROUP BY ALL),
foods AS (SELECT user_id, week, food_item FROM items GROUP BY user_id, week, food_item
          QUALIFY row_number() OVER (PARTITION BY user_id, week ORDER BY sum(cal) DESC, food_item) = 1)
SELECT w.user_id, w.week, w.n_meals, CAST(w.cal AS DOUBLE) / 10.0 AS total_calories,
       CAST(w.cal - b.cal AS DOUBLE) / 10.0 AS calories_change, w.score AS avg_nutrition_density, f.food_item AS top_food
FROM weeks w JOIN foods f ON f.user_id IS NOT DISTINCT FROM w.user_id AND f.week IS NOT DISTINCT FROM w.week
LEFT JOIN weeks b ON b.user_id IS NOT DISTINCT FROM w.user_id AND b.week = w.week - 7
"""
