"""Dashboard jobs over the stored item table (the ``nutrition_items`` export).

Each job reads the store and returns the figure or page the dashboard shows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.operators import items as item_ops
from platewise.operators import reports
from platewise.plans import sql_text as _q
from platewise.plans.context import Tables
from platewise.sources import item_store


def _items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).nutrition_items


def meal_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total meals processed: distinct non-null meal ids."""
    return reports.meal_count(_items(spark, tables_dir))


def nutrient_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact totals of the six headline nutrients."""
    return reports.nutrient_totals(_items(spark, tables_dir))


def avg_nutrition_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean density score over items."""
    return reports.avg_nutrition_density(_items(spark, tables_dir))


def dashboard_headline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight headline figures in one pass."""
    return reports.dashboard_headline(_items(spark, tables_dir))


def format_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline figures as display text."""
    return reports.format_metrics(reports.dashboard_headline(_items(spark, tables_dir)))


def distinct_meals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct meal cards of the gallery."""
    return reports.distinct_meals(_items(spark, tables_dir))


def meal_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meal id: item count, calorie total and mean density score."""
    return reports.meal_summary(_items(spark, tables_dir))


def calories_by_food(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calorie distribution by food name."""
    return reports.calories_by_food(_items(spark, tables_dir))


def gallery_page(spark: SparkSession, tables_dir: str, n: int = reports.PAGE_SIZE) -> DataFrame:
    """The first ``n`` meal cards in gallery order."""
    return reports.gallery_page(_items(spark, tables_dir), n)


def gallery_single_page(spark: SparkSession, tables_dir: str, page: int = 1,
                        size: int = reports.PAGE_SIZE) -> DataFrame:
    """One page of meal cards by page number."""
    return reports.gallery_single_page(_items(spark, tables_dir), page, size)


def gallery_remaining(spark: SparkSession, tables_dir: str, n: int = reports.PAGE_SIZE) -> DataFrame:
    """Total meals, meals left after ``n`` and the next page size."""
    return reports.gallery_remaining(_items(spark, tables_dir), n)


def gallery_items(spark: SparkSession, tables_dir: str, n: int = reports.PAGE_SIZE) -> DataFrame:
    """The visible cards with every stored item carrying their ids."""
    return reports.gallery_items(_items(spark, tables_dir), n)


def meal_detail(spark: SparkSession, tables_dir: str, image_id: str = "IMG_00000000") -> DataFrame:
    """The stored items of one meal id."""
    return reports.meal_detail(_items(spark, tables_dir), image_id)


def approx_meal_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct meal count (HyperLogLog++)."""
    return reports.approx_meal_count(_items(spark, tables_dir))


def conform_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both item-store exports in the display layout."""
    t = Tables(spark, tables_dir)
    return item_ops.conform_items(t.nutrition_items).unionByName(item_ops.conform_items(t.nutrition_items_v1))


def import_legacy_items(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Append both item-store exports to the item table, apart from any model's rows; returns the stored rows."""
    t, store = Tables(spark, tables_dir), store or item_store.default_store(spark)
    rows = item_ops.import_legacy_items(t.nutrition_items, t.nutrition_items_v1)
    item_store.write_items(rows, store)
    return item_store.read_items(spark, store).where("model_name is null").select(rows.columns)


# --- DuckDB statements stating what these jobs return --------------------------------------

_TOTALS = [("total_calories", "calories"), ("total_protein_g", "protein_g"), ("total_fat_g", "fat_g"),
           ("total_sugars_g", "sugars_g"), ("total_cholesterol_mg", "cholesterol_mg"),
           ("total_fiber_g", "dietary_fiber_g")]


def _exact_total(col: str) -> str:
    return f"coalesce(CAST(sum({_q.tenths(col)}) AS DOUBLE) / 10.0, 0.0)"


MEAL_COUNT_SQL = "SELECT count(DISTINCT image_id) AS meal_count FROM nutrition_items"

NUTRIENT_TOTALS_SQL = ("SELECT " + ", ".join(f"{_exact_total(c)} AS {n}" for n, c in _TOTALS)
                       + " FROM nutrition_items")

AVG_NUTRITION_DENSITY_SQL = "SELECT avg(nutrition_density) AS avg_nutrition_density FROM nutrition_items"

DASHBOARD_HEADLINE_SQL = ("SELECT count(DISTINCT image_id) AS meal_count, "
                          + ", ".join(f"{_exact_total(c)} AS {n}" for n, c in _TOTALS)
                          + ", avg(nutrition_density) AS avg_nutrition_density FROM nutrition_items")

DISTINCT_MEALS_SQL = 'SELECT DISTINCT image_id, image_path, user_id, "timestamp" FROM nutrition_items'

MEAL_SUMMARY_SQL = f"""
SELECT image_id, count(*) AS item_count, {_exact_total('calories')} AS total_calories,
       avg(nutrition_density) AS avg_nutrition_density
FROM nutrition_items WHERE image_id IS NOT NULL GROUP BY image_id
"""

CALORIES_BY_FOOD_SQL = f"""
SELECT food_item, {_exact_total('calories')} AS total_calories
FROM nutrition_items WHERE food_item IS NOT NULL GROUP BY food_item
"""

_GALLERY_ORDER = ('image_id ASC NULLS FIRST, image_path ASC NULLS FIRST, user_id ASC NULLS FIRST, '
                  '"timestamp" ASC NULLS FIRST')

GALLERY_PAGE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_GALLERY_ORDER}) AS INTEGER) AS rank,
       image_id, image_path, user_id, "timestamp"
FROM (SELECT DISTINCT image_id, image_path, user_id, "timestamp" FROM nutrition_items)
ORDER BY {_GALLERY_ORDER} LIMIT 10
"""

GALLERY_SINGLE_PAGE_SQL = GALLERY_PAGE_SQL

GALLERY_REMAINING_SQL = """
SELECT total_meals, greatest(total_meals - 10, 0) AS remaining,
       least(10, greatest(total_meals - 10, 0)) AS next_page
FROM (SELECT count(*) AS total_meals
      FROM (SELECT DISTINCT image_id, image_path, user_id, "timestamp" FROM nutrition_items))
"""

GALLERY_ITEMS_SQL = f"""
WITH cards AS (
  SELECT DISTINCT image_id, image_path, user_id, "timestamp" FROM nutrition_items
  ORDER BY {_GALLERY_ORDER} LIMIT 10
)
SELECT c.image_id, c.image_path, c.user_id, c."timestamp", i.food_item, i.estimated_weight_g, i.calories,
       i.protein_g, i.fat_g, i.carbs_g, i.sugars_g, i.cholesterol_mg, i.dietary_fiber_g,
       i.nutrition_density, i.ingredients
FROM cards c JOIN nutrition_items i ON i.image_id = c.image_id
"""

MEAL_DETAIL_SQL = """
SELECT food_item, estimated_weight_g, calories, protein_g, fat_g, carbs_g, sugars_g, cholesterol_mg,
       dietary_fiber_g, nutrition_density, ingredients
FROM nutrition_items WHERE image_id = 'IMG_00000000'
"""

CONFORM_ITEMS_SQL = """
SELECT image_id, user_id, "timestamp", image_path, food_item, estimated_weight_g, calories, protein_g,
       fat_g, carbs_g, sugars_g, cholesterol_mg, dietary_fiber_g, nutrition_density, ingredients
FROM nutrition_items
UNION ALL
SELECT image_id, user_id, "timestamp", image_path, food_item, estimated_weight_g, calories, protein_g,
       fat_g, carbs_g, 0.0, 0.0, 0.0, nutrition_density, ingredients
FROM nutrition_items_v1
"""

_LEGACY_MEASURES_V2 = ", ".join(
    f"{_q.round1(c)} AS {c}" for c in ["estimated_weight_g", "calories", "protein_g", "fat_g", "carbs_g",
                                       "sugars_g", "cholesterol_mg", "dietary_fiber_g", "nutrition_density"])
_LEGACY_MEASURES_V1 = ", ".join(
    [f"{_q.round1(c)} AS {c}" for c in ["estimated_weight_g", "calories", "protein_g", "fat_g", "carbs_g"]]
    + ["0.0::DOUBLE AS sugars_g", "0.0::DOUBLE AS cholesterol_mg", "0.0::DOUBLE AS dietary_fiber_g",
       f"{_q.round1('nutrition_density')} AS nutrition_density"])
_LEGACY_TS = ("CASE WHEN regexp_full_match(\"timestamp\", '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?') "
              "THEN TRY_CAST(\"timestamp\" AS TIMESTAMP) END")

IMPORT_LEGACY_ITEMS_SQL = f"""
SELECT image_id, user_id, {_LEGACY_TS} AS "timestamp", image_path, food_item, {_LEGACY_MEASURES_V2},
       ingredients, NULL::VARCHAR AS model_name, NULL::INTEGER AS det_idx, NULL::VARCHAR AS source_path,
       NULL::BOOLEAN AS catalog_hit
FROM nutrition_items
UNION ALL
SELECT image_id, user_id, {_LEGACY_TS} AS "timestamp", image_path, food_item, {_LEGACY_MEASURES_V1},
       ingredients, NULL::VARCHAR, NULL::INTEGER, NULL::VARCHAR, NULL::BOOLEAN
FROM nutrition_items_v1
"""


def meal_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct meal card with its gallery rank, ranked in parallel (for deep paging)."""
    return reports.ranked_meals(_items(spark, tables_dir))


MEAL_RANKS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_GALLERY_ORDER}) AS INTEGER) AS rank,
       image_id, image_path, user_id, "timestamp"
FROM (SELECT DISTINCT image_id, image_path, user_id, "timestamp" FROM nutrition_items)
"""
