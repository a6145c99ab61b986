"""Dashboard figures that have no SQL statement: display text and the approximate count."""

from __future__ import annotations

from platewise.plans import dashboard
from tests.conftest import tables_dir


def test_format_metrics_matches_python_formatting(spark):
    for folder in ("sf0.001", "odd"):
        d = tables_dir(folder)
        h = dashboard.dashboard_headline(spark, d).first()
        text = dashboard.format_metrics(spark, d).first()
        assert text["meal_count_text"] == str(h["meal_count"])
        assert text["total_calories_text"] == f"{h['total_calories']:,.1f}"
        assert text["total_protein_g_text"] == f"{h['total_protein_g']:,.1f}"
        assert text["total_fat_g_text"] == f"{h['total_fat_g']:,.1f}"
        assert text["total_sugars_g_text"] == f"{h['total_sugars_g']:,.1f}"
        assert text["total_cholesterol_mg_text"] == f"{h['total_cholesterol_mg']:,.1f}"
        assert text["total_fiber_text"] == f"{h['total_fiber_g']:,.1f}"
        assert text["avg_nutrition_density_text"] == f"{h['avg_nutrition_density']:.1f}"


def test_approx_meal_count_is_close(spark):
    for folder in ("sf0.001", "sf0.01", "odd"):
        d = tables_dir(folder)
        exact = dashboard.meal_count(spark, d).first()[0]
        estimate = dashboard.approx_meal_count(spark, d).first()[0]
        assert abs(estimate - exact) <= 0.05 * exact


def test_isolate_failures_status_and_error_text(spark):
    from platewise.plans import inspection
    from tests.conftest import duck

    for folder in ("sf0.001", "odd"):
        d = tables_dir(folder)
        got = {r["image_path"]: (r["status"], r["error"]) for r in inspection.isolate_failures(spark, d).collect()}
        want = dict(duck(d).execute(
            "SELECT image_path, status FROM (" + inspection.PHOTO_OUTCOMES_SQL + ")").fetchall())
        assert {k: v[0] for k, v in got.items()} == want
        assert all((status == "error") == (error is not None and error != "") for status, error in got.values())
        failed = dict(duck(d).execute(
            "SELECT image_path, any_value(error) FROM photo_runs WHERE model_name = 'best_1' AND status = 'error' "
            "GROUP BY image_path").fetchall())
        logged = set(got)
        for path, text in failed.items():
            if path in logged and text is not None:
                assert got[path] == ("error", text)


def test_mean_text_is_null_without_values(spark):
    from platewise.operators import reports

    empty = spark.createDataFrame([("IMG_1", 1.0, None)], "image_id string, calories double, "
                                  "nutrition_density double")
    for c in ("protein_g", "fat_g", "sugars_g", "cholesterol_mg", "dietary_fiber_g"):
        empty = empty.withColumn(c, empty["calories"])
    row = reports.format_metrics(reports.dashboard_headline(empty)).first()
    assert row["avg_nutrition_density_text"] is None
    assert row["total_calories_text"] == "1.0" and row["meal_count_text"] == "1"


def test_per_meal_and_per_food_totals_add_up(spark):
    from platewise.operators import reports
    from platewise.plans import dashboard
    from platewise.plans.context import Tables

    for folder in ("sf0.001", "odd"):
        d = tables_dir(folder)
        items = Tables(spark, d).nutrition_items
        total = dashboard.nutrient_totals(spark, d).first()["total_calories"]
        unnamed = reports.nutrient_totals(items.where("food_item IS NULL")).first()["total_calories"]
        no_id = reports.nutrient_totals(items.where("image_id IS NULL")).first()["total_calories"]
        by_food = sum(r["total_calories"] for r in dashboard.calories_by_food(spark, d).collect())
        by_meal = sum(r["total_calories"] for r in dashboard.meal_summary(spark, d).collect())
        assert abs(by_food + unnamed - total) < 1e-6
        assert abs(by_meal + no_id - total) < 1e-6
