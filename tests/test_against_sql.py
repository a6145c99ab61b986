"""Each job compared with a DuckDB statement that states what it returns."""

from __future__ import annotations

import pytest

from platewise.plans import batch, dashboard, inspection, photos
from tests.conftest import assert_same_rows, tables_dir

CASES = {
    "calories_by_food_from_log": (batch.calories_by_food_from_log, batch.CALORIES_BY_FOOD_FROM_LOG_SQL),
    "items_from_log": (batch.build_items, batch.ITEMS_FROM_LOG_SQL),
    "nutrient_totals_from_log": (batch.nutrient_totals_from_log, batch.NUTRIENT_TOTALS_FROM_LOG_SQL),
    "meal_count": (dashboard.meal_count, dashboard.MEAL_COUNT_SQL),
    "nutrient_totals": (dashboard.nutrient_totals, dashboard.NUTRIENT_TOTALS_SQL),
    "avg_nutrition_density": (dashboard.avg_nutrition_density, dashboard.AVG_NUTRITION_DENSITY_SQL),
    "dashboard_headline": (dashboard.dashboard_headline, dashboard.DASHBOARD_HEADLINE_SQL),
    "distinct_meals": (dashboard.distinct_meals, dashboard.DISTINCT_MEALS_SQL),
    "meal_summary": (dashboard.meal_summary, dashboard.MEAL_SUMMARY_SQL),
    "calories_by_food": (dashboard.calories_by_food, dashboard.CALORIES_BY_FOOD_SQL),
    "gallery_page": (dashboard.gallery_page, dashboard.GALLERY_PAGE_SQL),
    "gallery_single_page": (dashboard.gallery_single_page, dashboard.GALLERY_SINGLE_PAGE_SQL),
    "gallery_remaining": (dashboard.gallery_remaining, dashboard.GALLERY_REMAINING_SQL),
    "gallery_items": (dashboard.gallery_items, dashboard.GALLERY_ITEMS_SQL),
    "meal_detail": (dashboard.meal_detail, dashboard.MEAL_DETAIL_SQL),
    "meal_ranks": (dashboard.meal_ranks, dashboard.MEAL_RANKS_SQL),
    "conform_items": (dashboard.conform_items, dashboard.CONFORM_ITEMS_SQL),
    "import_legacy_items": (dashboard.import_legacy_items, dashboard.IMPORT_LEGACY_ITEMS_SQL),
    "snap_polygon": (inspection.snap_polygon, inspection.SNAP_POLYGON_SQL),
    "polygon_area": (inspection.polygon_area, inspection.POLYGON_AREA_SQL),
    "filter_confidence": (inspection.filter_confidence, inspection.FILTER_CONFIDENCE_SQL),
    "default_plate": (inspection.default_plate, inspection.DEFAULT_PLATE_SQL),
    "explode_items": (inspection.explode_items, inspection.EXPLODE_ITEMS_SQL),
    "resolve_class_names": (inspection.resolve_class_names, inspection.RESOLVE_CLASS_NAMES_SQL),
    "unknown_class_ids": (inspection.unknown_class_ids, inspection.UNKNOWN_CLASS_IDS_SQL),
    "lookup_nutrition": (inspection.lookup_nutrition, inspection.LOOKUP_NUTRITION_SQL),
    "catalog_misses": (inspection.catalog_misses, inspection.CATALOG_MISSES_SQL),
    "validate_detections": (inspection.validate_detections, inspection.VALIDATE_DETECTIONS_SQL),
    "validate_meals": (inspection.validate_meals, inspection.VALIDATE_MEALS_SQL),
    "annotation_overlay": (inspection.annotation_overlay, inspection.ANNOTATION_OVERLAY_SQL),
    "image_id_collisions": (inspection.image_id_collisions, inspection.IMAGE_ID_COLLISIONS_SQL),
    "annotated_path_collisions": (inspection.annotated_path_collisions, inspection.ANNOTATED_PATH_COLLISIONS_SQL),
    "annotated_path": (inspection.annotated_path, inspection.ANNOTATED_PATH_SQL),
    "format_timestamps": (inspection.format_timestamps, inspection.FORMAT_TIMESTAMPS_SQL),
    "join_ingredients": (inspection.join_ingredients, inspection.JOIN_INGREDIENTS_SQL),
    "load_catalog": (inspection.load_catalog, inspection.LOAD_CATALOG_SQL),
    "isolate_failures": (inspection.isolate_failures, inspection.ISOLATE_FAILURES_SQL),
    "photo_outcomes": (inspection.photo_outcomes, inspection.PHOTO_OUTCOMES_SQL),
    "photos_to_infer": (inspection.photos_to_infer, inspection.PHOTOS_TO_INFER_SQL),
    "attach_detections": (batch.attach_detections, batch.ATTACH_DETECTIONS_SQL),
    "calibrate_area": (batch.calibrate_area, batch.CALIBRATE_AREA_SQL),
    "estimate_volume": (batch.estimate_volume, batch.ESTIMATE_VOLUME_SQL),
    "estimate_weight": (batch.estimate_weight, batch.ESTIMATE_WEIGHT_SQL),
    "scale_nutrients": (batch.scale_nutrients, batch.SCALE_NUTRIENTS_SQL),
    "flatten_items": (batch.flatten_items, batch.FLATTEN_ITEMS_SQL),
    "headline_by_model": (batch.headline_by_model, batch.HEADLINE_BY_MODEL_SQL),
    "compare_models": (batch.compare_models, batch.COMPARE_MODELS_SQL),
    "daily_calories_by_user": (batch.daily_calories_by_user, batch.DAILY_CALORIES_BY_USER_SQL),
    "model_agreement": (batch.model_agreement, batch.MODEL_AGREEMENT_SQL),
    "weekly_user_report": (batch.weekly_user_report, batch.WEEKLY_USER_REPORT_SQL),
    "scan_photos": (photos.scan_photos, photos.SCAN_PHOTOS_SQL),
    "analyze_photos": (photos.analyze_photos, photos.ANALYZE_PHOTOS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    d = tables_dir(folder)
    assert_same_rows(job(spark, d), sql, d)
