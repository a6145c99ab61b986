"""The item table: one row per logged meal and detected food.

Per-photo work (area, class, catalog values) is done once per detection in
``photo_items``; it does not depend on the plate.  Log rows are then joined to
it on ``image_path`` with ``hot_key_join``, because one demo photo may be
shared by a large share of the log.  Reports that need only totals never
expand to log rows at all: they count log rows per (photo, plate) first
(``plate_counts``) and weight each photo's items by that count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise import schemas
from platewise.functions.nutrition import DEFAULT_PLATE_CM, default_plate, portion_weight
from platewise.functions.rounding import with_rounded
from platewise.functions.text import annotated_path
from platewise.operators.detections import explode_sets
from platewise.operators.skew import hot_key_join
from platewise.schemas import ITEM_COLUMNS, ITEM_MEASURES, NUTRIENT_SOURCES

LOG_COLUMNS = ["image_id", "user_id", "timestamp", "image_path", "plate_diameter_cm"]


def with_plate(meal_log: DataFrame, default: float = DEFAULT_PLATE_CM) -> DataFrame:
    """Log rows with the effective plate diameter ``plate_cm``."""
    return meal_log.withColumn("plate_cm", default_plate("plate_diameter_cm", default))


def add_item_measures(df: DataFrame, plate_col: str = "plate_cm", tenths_suffix: str | None = None) -> DataFrame:
    """Add the nine rounded item measures from area_px, the plate and catalog values.

    ``df`` needs area_px, the plate column, density, the seven per-100 g
    values and nutrition_density (which is replaced by its rounding).
    """
    weighted = df.withColumn("__weight", portion_weight(F.col("area_px"), F.col(plate_col), F.col("density")))
    weight = F.col("__weight")
    raw = {"estimated_weight_g": weight}
    for out, src in NUTRIENT_SOURCES.items():
        raw[out] = (weight / F.lit(100.0)) * F.col(src)
    raw["nutrition_density"] = F.col("nutrition_density")
    return with_rounded(weighted, raw, tenths_suffix).drop("__weight")


def attach_detections(meal_log: DataFrame, detections: DataFrame, skew: dict | None = None) -> DataFrame:
    """Every log row paired with each distinct detection of its photo.

    ``detections`` holds one model's detections (without model_name); exact
    repeats collapse when they are nested per photo, and the skew-safe join
    then sees one row per photo.
    """
    fields = [c for c in detections.columns if c != "image_path"]
    nested = (detections.groupBy("image_path")
              .agg(F.array_sort(F.collect_set(F.struct(*fields))).alias("_dets")))
    joined = hot_key_join(meal_log.select(*LOG_COLUMNS), nested, "image_path", "_dets", **(skew or {}))
    return (joined.select(*LOG_COLUMNS, F.explode("_dets").alias("_d"))
            .select(*LOG_COLUMNS, *[F.col("_d")[c].alias(c) for c in fields]))


def items_for_log(meal_log: DataFrame, photo_sets: DataFrame, nutrition: DataFrame,
                  skew: dict | None = None, default_plate_cm: float = DEFAULT_PLATE_CM) -> DataFrame:
    """The item table rows for a log and one model's ``photo_detection_sets``.

    Columns follow ``schemas.ITEMS``: the original 15 store columns (with the
    annotated path under ``image_path``), then model_name, det_idx,
    source_path (the logged photo) and catalog_hit.
    """
    log = with_plate(meal_log.select(*LOG_COLUMNS), default_plate_cm).drop("plate_diameter_cm")
    joined = hot_key_join(log, photo_sets, "image_path", "dets", **(skew or {}))
    return item_rows(explode_sets(joined, nutrition))


def item_rows(portions: DataFrame) -> DataFrame:
    """The item table's rows from log rows (with ``plate_cm``) that each carry one detection and its food."""
    return add_item_measures(portions).select(
        "image_id", "user_id", "timestamp",
        annotated_path("image_path").alias("image_path"),
        "food_item",
        *ITEM_MEASURES,
        "ingredients", "model_name", "det_idx",
        F.col("image_path").alias("source_path"),
        "catalog_hit",
    )


def flatten_items(items: DataFrame) -> DataFrame:
    """The item rows in the original 15-column store layout."""
    return items.select(*schemas.STORE_COLUMNS)


def plate_counts(meal_log: DataFrame, default_plate_cm: float = DEFAULT_PLATE_CM) -> DataFrame:
    """Log rows counted per (image_path, plate_cm): the log pre-aggregated.

    A photo shared by many meals collapses to one row per plate diameter, so
    the later join with per-photo items is free of skew.
    """
    return (with_plate(meal_log.select("image_path", "plate_diameter_cm"), default_plate_cm)
            .groupBy("image_path", "plate_cm")
            .agg(F.count(F.lit(1)).alias("log_rows")))


def items_by_plate(counts: DataFrame, items_per_photo: DataFrame) -> DataFrame:
    """Per (photo, plate, detection): the item measures, also in whole tenths, with log_rows.

    Joins ``plate_counts`` with ``photo_items``; each measure ``c`` also
    appears as ``c_tenths`` (bigint), to be multiplied by ``log_rows`` and
    summed exactly.
    """
    joined = counts.join(items_per_photo, ["image_path"], "inner")
    rows = add_item_measures(joined, tenths_suffix="_tenths")
    return rows.select(
        "image_path", "plate_cm", "log_rows", "model_name", "det_idx", "food_item",
        *[f"{c}_tenths" for c in ITEM_MEASURES], *ITEM_MEASURES,
    )


def items_to_json(counts: DataFrame, items_per_photo: DataFrame) -> DataFrame:
    """Each (photo, plate) with its items serialised as a JSON array.

    Objects carry food_item, the nine measures, ingredients and
    annotated_path, in det_idx order; a photo without items gives '[]'.
    """
    keys = counts.select("image_path", "plate_cm").distinct()
    joined = add_item_measures(keys.join(items_per_photo, ["image_path"], "left"))
    item = F.struct(
        F.col("det_idx").alias("_order"),
        F.col("food_item"),
        *[F.col(c) for c in ITEM_MEASURES],
        F.col("ingredients"),
        annotated_path("image_path").alias("annotated_path"),
    )
    grouped = (joined.groupBy("image_path", "plate_cm")
               .agg(F.array_sort(F.collect_list(F.when(F.col("det_idx").isNotNull(), item))).alias("_items")))
    fields = schemas.ITEM_JSON_FIELDS
    ordered = F.transform("_items", lambda x: F.struct(*[x[f].alias(f) for f in fields]))
    return grouped.select(
        "image_path", "plate_cm",
        F.to_json(ordered).alias("items_json"),
        F.size("_items").alias("n_items"),
    )


def items_from_json(df: DataFrame, column: str = "items_json") -> DataFrame:
    """One typed row per element of each JSON item array, with its position.

    Null, empty or malformed text and '[]' give no rows; a field missing from
    an object is null.
    """
    keep = [c for c in df.columns if c != column]
    parsed = df.select(*keep, F.from_json(F.col(column), schemas.ITEM_JSON).alias("_arr"))
    return (parsed.select(*keep, F.posexplode("_arr").alias("pos", "_item"))
            .select(*keep, F.col("pos").cast("int").alias("pos"),
                    *[F.col("_item")[f].alias(f) for f in schemas.ITEM_JSON_FIELDS]))


_TS_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$"


def parse_storage_timestamp(text) -> F.Column:
    """Text ``yyyy-MM-dd HH:mm:ss[.fraction]`` to timestamp_ntz; other text to null."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(_TS_PATTERN), t.try_cast("timestamp_ntz"))


def conform_items(items: DataFrame, key_columns=("image_id", "user_id", "timestamp", "image_path")) -> DataFrame:
    """Bring an item-store export to the display layout.

    Key columns first, then the 11 display columns in order.  A missing
    measure column is added as 0.0 and a missing text column as ''; stored
    values, nulls included, are kept.
    """
    cols = []
    for c in list(key_columns) + schemas.DISPLAY_COLUMNS:
        if c in items.columns:
            cols.append(F.col(c))
        elif c in ITEM_MEASURES:
            cols.append(F.lit(0.0).alias(c))
        else:
            cols.append(F.lit("").alias(c))
    return items.select(*cols)


def import_legacy_items(*exports: DataFrame) -> DataFrame:
    """Typed item rows from exports of the older item store.

    Repeated rows stay.  Text timestamps are parsed (other text gives null),
    measures are rounded to one decimal (removing float32 noise), missing
    measure columns are 0.0, and the model, index, source and hit columns are
    null.
    """
    frames = [conform_items(e) for e in exports]
    merged = frames[0]
    for f in frames[1:]:
        merged = merged.unionByName(f)
    rounded = with_rounded(merged, {c: F.col(c) for c in ITEM_MEASURES})
    return rounded.select(
        "image_id", "user_id",
        parse_storage_timestamp("timestamp").alias("timestamp"),
        "image_path", "food_item",
        *ITEM_MEASURES,
        "ingredients",
        F.lit(None).cast("string").alias("model_name"),
        F.lit(None).cast("int").alias("det_idx"),
        F.lit(None).cast("string").alias("source_path"),
        F.lit(None).cast("boolean").alias("catalog_hit"),
    ).select(*ITEM_COLUMNS)

