"""Checks on the meal log: rows the upload form would refuse, and id or path collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.text import annotated_path, is_photo_name

LOG_COLUMNS = ["image_id", "user_id", "timestamp", "image_path", "plate_diameter_cm"]
#: Plate diameters the upload form accepts, in centimetres (inclusive).
PLATE_RANGE_CM = (10.0, 50.0)


def flag_meals(meal_log: DataFrame, plate_range: tuple[float, float] = PLATE_RANGE_CM) -> DataFrame:
    """Log rows with ``reject_reason``: the first rule of the upload form they break.

    'plate_out_of_range' for a non-null diameter that is NaN or outside the
    range, then 'unsupported_type' for a photo that is not png/jpg/jpeg,
    else null.  A null diameter is accepted (it reads as the default later).
    """
    lo, hi = plate_range
    p = F.col("plate_diameter_cm")
    bad_plate = p.isNotNull() & (F.isnan(p) | (p < F.lit(float(lo))) | (p > F.lit(float(hi))))
    reason = (F.when(bad_plate, F.lit("plate_out_of_range"))
              .when(~is_photo_name("image_path"), F.lit("unsupported_type")))
    return meal_log.select(*LOG_COLUMNS, reason.alias("reject_reason"))


def accepted_meals(flagged: DataFrame) -> DataFrame:
    """The rows of ``flag_meals`` that pass, in the log's five columns."""
    return flagged.where(F.col("reject_reason").isNull()).select(*LOG_COLUMNS)


def image_id_collisions(meal_log: DataFrame) -> DataFrame:
    """Meal ids used by more than one log row, with how they differ.

    Exact copies are collapsed first by a partially aggregated count, so a
    large group of repeated rows never reaches one task whole.
    """
    rows = meal_log.groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (rows.groupBy("image_id")
            .agg(F.sum("_copies").cast("bigint").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_distinct_rows"),
                 F.count_distinct("image_path").alias("n_paths"),
                 F.count_distinct("user_id").alias("n_users"))
            .where(F.col("n_rows") >= 2))


def annotated_path_collisions(meal_log: DataFrame) -> DataFrame:
    """Annotated paths shared by two or more different logged photos."""
    photos = meal_log.select("image_path").where(F.col("image_path").isNotNull()).distinct()
    return (photos.groupBy(annotated_path("image_path").alias("annotated_path"))
            .agg(F.count(F.lit(1)).alias("n_sources"),
                 F.array_sort(F.collect_list("image_path")).alias("source_paths"))
            .where(F.col("n_sources") >= 2))
