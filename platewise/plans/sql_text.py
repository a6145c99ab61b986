"""Building blocks for the DuckDB statements that state what some jobs return.

The statements are tests of the Spark jobs: they compute the same results
with plain SQL over the same tables, registered as views under their names.
"""

from __future__ import annotations


def round1(expr: str) -> str:
    """SQL for the exact one-decimal rounding of ``expr`` (ties to even)."""
    x = f"({expr})"
    s = f"({x} * 8 + {x} * 2)"
    e = f"({x} * 2 - ({s} - {x} * 8))"
    f = f"floor({s})"
    n = (f"(CASE WHEN {s} - {f} > 0.5 THEN {f} + 1 WHEN {s} - {f} < 0.5 THEN {f} "
         f"WHEN {e} > 0 THEN {f} + 1 WHEN {e} < 0 THEN {f} ELSE {f} + (({f} % 2) + 2) % 2 END)")
    return f"(CAST({n} AS DOUBLE) / 10.0::DOUBLE)"


def tenths(expr: str) -> str:
    """SQL for ``expr`` rounded to one decimal, as whole tenths (BIGINT)."""
    return f"CAST(round({round1(expr)} * 10) AS BIGINT)"


def polygon_area(col: str = "polygon") -> str:
    """SQL for the shoelace area of the outline truncated to whole pixels."""
    nxt = f"{col}[(i % len({col})) + 1]"
    term = (f"trunc({col}[i].x)::BIGINT * trunc({nxt}.y)::BIGINT"
            f" - trunc({nxt}.x)::BIGINT * trunc({col}[i].y)::BIGINT")
    return (f"(CASE WHEN {col} IS NULL OR len({col}) < 3 THEN 0.0::DOUBLE ELSE "
            f"abs(list_sum([{term} FOR i IN range(1, len({col}) + 1)])) / 2.0::DOUBLE END)")


def plate(col: str = "plate_diameter_cm") -> str:
    """SQL for the effective plate diameter (null, 0 or NaN read as 26)."""
    return f"(CASE WHEN {col} IS NULL OR isnan({col}) OR {col} = 0 THEN 26.0::DOUBLE ELSE {col} END)"


CATALOG_VALUES = ["density", "cal_100g", "protein", "fat", "carbs", "sugars", "cholesterol",
                  "dietary_fiber", "nutrition_density"]


def kept_items(model: str = "best_1", threshold: float = 0.25) -> str:
    """SQL (a list of CTEs, no WITH) for one model's usable detections with catalog values.

    Defines ``kept_items(image_path, det_idx, food_item, catalog_hit, area_px,
    density, cal_100g, ..., nutrition_density, ingredients)``.
    """
    fallback = ", ".join(
        f"CASE WHEN c.food_key IS NOT NULL THEN coalesce(c.{v}, 0.0) ELSE coalesce(d.{v}, 0.0) END AS {v}"
        for v in CATALOG_VALUES)
    return f"""
kept_raw AS (
  SELECT DISTINCT ON (image_path, det_idx) image_path, det_idx, class_id, polygon
  FROM detections WHERE model_name = '{model}' AND confidence > {threshold}
),
kept_named AS (
  SELECT k.*, n.food_item
  FROM kept_raw k
  LEFT JOIN (SELECT DISTINCT class_id, food_item FROM class_names WHERE model_name = '{model}') n
    ON n.class_id = k.class_id
),
kept_good AS (
  SELECT * FROM kept_named k
  WHERE NOT EXISTS (SELECT 1 FROM kept_named b WHERE b.image_path = k.image_path AND b.food_item IS NULL)
),
kept_items AS (
  SELECT g.image_path, g.det_idx, g.food_item, c.food_key IS NOT NULL AS catalog_hit,
         {polygon_area('g.polygon')} AS area_px,
         {fallback},
         CASE WHEN c.food_key IS NOT NULL THEN coalesce(array_to_string(c.ingredients, ', '), '')
              ELSE coalesce(array_to_string(d.ingredients, ', '), '') END AS ingredients
  FROM kept_good g
  LEFT JOIN food_catalog c ON c.food_key = lower(g.food_item)
  LEFT JOIN food_catalog d ON d.food_key = 'default'
)"""


MEASURE_SQL = {
    "estimated_weight_g": "weight",
    "calories": "(weight / 100.0::DOUBLE) * cal_100g",
    "protein_g": "(weight / 100.0::DOUBLE) * protein",
    "fat_g": "(weight / 100.0::DOUBLE) * fat",
    "carbs_g": "(weight / 100.0::DOUBLE) * carbs",
    "sugars_g": "(weight / 100.0::DOUBLE) * sugars",
    "cholesterol_mg": "(weight / 100.0::DOUBLE) * cholesterol",
    "dietary_fiber_g": "(weight / 100.0::DOUBLE) * dietary_fiber",
    "nutrition_density": "nutrition_density",
}


def weight(area: str = "area_px", plate_cm: str = "plate_cm", density: str = "density") -> str:
    u = f"({plate_cm} / 500.0::DOUBLE)"
    return f"((({area} * ({u} * {u})) * 2.0::DOUBLE) * {density})"
