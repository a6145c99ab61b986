"""The rules that are easy to get wrong, each on a few rows built here (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from platewise.plans import batch, dashboard, inspection, photos
from tests.builders import T0, square, write_tables


def _items(spark, folder, **kw):
    return batch.build_items(spark, folder, **kw).collect()


def test_photo_without_detections_has_no_items_and_is_empty(spark):
    folder = write_tables(
        spark,
        meal_log=[("M1", "U", T0, "p/a.png", 26.0), ("M2", "U", T0, "p/none.png", 26.0)],
        detections=[("p/a.png", "best_1", 0, 1, 0.9, square(10.0))],
        class_names=[("best_1", 1, "lentil")],
        photo_runs=[("p/a.png", "best_1", "ok", None, T0, 100, 100),
                    ("p/none.png", "best_1", "empty", None, T0, 100, 100)],
    )
    assert {r["image_id"] for r in _items(spark, folder)} == {"M1"}
    status = {r["image_path"]: r["status"] for r in inspection.isolate_failures(spark, folder).collect()}
    assert status == {"p/a.png": "ok", "p/none.png": "empty"}


def test_unknown_class_drops_the_whole_photo_only(spark):
    folder = write_tables(
        spark,
        meal_log=[("M1", "U", T0, "p/bad.png", 26.0), ("M2", "U", T0, "p/good.png", 26.0)],
        detections=[("p/bad.png", "best_1", 0, 1, 0.9, square(10.0)),
                    ("p/bad.png", "best_1", 1, 99, 0.9, square(10.0)),
                    ("p/bad.png", "best_1", 2, 98, 0.2, square(10.0)),
                    ("p/good.png", "best_1", 0, 1, 0.9, square(10.0))],
        class_names=[("best_1", 1, "lentil")],
        photo_runs=[("p/bad.png", "best_1", "ok", None, T0, 10, 10), ("p/good.png", "best_1", "ok", None, T0, 10, 10)],
    )
    assert {r["image_id"] for r in _items(spark, folder)} == {"M2"}
    unknown = inspection.unknown_class_ids(spark, folder).collect()
    assert [(r["image_path"], r["n_kept"], r["n_unknown"], r["class_ids"]) for r in unknown] == [
        ("p/bad.png", 2, 1, [99])]
    failures = {r["image_path"]: (r["status"], r["error"]) for r in inspection.isolate_failures(spark, folder).collect()}
    assert failures["p/bad.png"][0] == "error" and "99" in failures["p/bad.png"][1]
    assert failures["p/good.png"] == ("ok", None)


def test_missing_run_and_failed_run_are_errors(spark):
    folder = write_tables(
        spark,
        meal_log=[("M1", "U", T0, "p/norun.png", 26.0), ("M2", "U", T0, "p/broken.png", 26.0)],
        photo_runs=[("p/broken.png", "best_1", "error", "file not found: p/broken.png", T0, None, None)],
        class_names=[("best_1", 1, "lentil")],
    )
    rows = {r["image_path"]: (r["status"], r["error"]) for r in inspection.isolate_failures(spark, folder).collect()}
    assert rows["p/broken.png"] == ("error", "file not found: p/broken.png")
    assert rows["p/norun.png"][0] == "error" and rows["p/norun.png"][1]
    todo = {r["image_path"] for r in inspection.photos_to_infer(spark, folder).collect()}
    assert todo == {"p/norun.png"}


def test_equal_file_names_share_the_annotated_path(spark):
    folder = write_tables(
        spark,
        meal_log=[("M1", "U", T0, "a/x.png", 26.0), ("M2", "U", T0, "b/x.png", 26.0)],
        detections=[("a/x.png", "best_1", 0, 1, 0.9, square(10.0)), ("b/x.png", "best_1", 0, 1, 0.9, square(10.0))],
        class_names=[("best_1", 1, "lentil")],
    )
    rows = _items(spark, folder)
    assert {r["image_path"] for r in rows} == {"data/annotated/annotated_x.png"}
    assert {r["source_path"] for r in rows} == {"a/x.png", "b/x.png"}
    collisions = inspection.annotated_path_collisions(spark, folder).collect()
    assert [(r["annotated_path"], r["n_sources"], r["source_paths"]) for r in collisions] == [
        ("data/annotated/annotated_x.png", 2, ["a/x.png", "b/x.png"])]


def test_repeats_and_short_outlines(spark):
    folder = write_tables(
        spark,
        meal_log=[("M1", "U", T0, "p/a.png", 26.0), ("M1", "U", T0, "p/a.png", 26.0)],
        detections=[("p/a.png", "best_1", 0, 1, 0.9, square(10.0)),
                    ("p/a.png", "best_1", 0, 1, 0.9, square(10.0)),
                    ("p/a.png", "best_1", 1, 1, 0.8, square(10.0)),
                    ("p/a.png", "best_1", 2, 1, 0.7, [{"x": 1.0, "y": 1.0}, {"x": 9.0, "y": 9.0}]),
                    ("p/a.png", "best_1", 3, 1, 0.7, None)],
        class_names=[("best_1", 1, "lentil")],
    )
    rows = _items(spark, folder)
    # Two identical log rows x four distinct detections; copies of a detection count once.
    assert len(rows) == 8
    short = [r for r in rows if r["det_idx"] in (2, 3)]
    assert all(r["estimated_weight_g"] == 0.0 and r["nutrition_density"] == 64.0 for r in short)


def test_catalog_lookup_is_by_lower_case_without_trimming(spark):
    folder = write_tables(
        spark,
        meal_log=[("M1", "U", T0, "p/a.png", 26.0)],
        detections=[("p/a.png", "best_1", i, i, 0.9, square(100.0)) for i in range(4)],
        class_names=[("best_1", 0, "Lentil"), ("best_1", 1, "lentil"), ("best_1", 2, "lentil "), ("best_1", 3, "plain")],
    )
    rows = {r["det_idx"]: r for r in _items(spark, folder)}
    assert rows[0]["catalog_hit"] and rows[1]["catalog_hit"] and not rows[2]["catalog_hit"]
    assert rows[0]["calories"] == rows[1]["calories"] == 60.6
    assert rows[2]["estimated_weight_g"] == 21.6 and rows[2]["calories"] == 17.3
    # A known food without a sugars value gets 0.0, never the default's 2.0.
    assert rows[3]["sugars_g"] == 0.0 and rows[3]["catalog_hit"]
    foods = {r["food_item"] for r in batch.calories_by_food_from_log(spark, folder).collect()}
    assert foods == {"Lentil", "lentil", "lentil ", "plain"}
    misses = {r["food_item"] for r in inspection.catalog_misses(spark, folder).collect()}
    assert misses == {"lentil "}


def test_confidence_threshold_is_strict(spark):
    folder = write_tables(
        spark,
        meal_log=[("M1", "U", T0, "p/a.png", 26.0)],
        detections=[("p/a.png", "best_1", 0, 1, 0.24, square(10.0)), ("p/a.png", "best_1", 1, 1, 0.25, square(10.0)),
                    ("p/a.png", "best_1", 2, 1, 0.26, square(10.0)), ("p/a.png", "best_1", 3, 1, None, square(10.0))],
        class_names=[("best_1", 1, "lentil")],
    )
    assert [r["det_idx"] for r in _items(spark, folder)] == [2]
    assert [r["det_idx"] for r in inspection.filter_confidence(spark, folder).collect()] == [2]


def test_dirty_plates_read_as_default_but_negatives_are_kept(spark):
    plates = [None, 0.0, float("nan"), 26.0, -26.0]
    folder = write_tables(
        spark,
        meal_log=[(f"M{i}", "U", T0, "p/a.png", p) for i, p in enumerate(plates)],
        detections=[("p/a.png", "best_1", 0, 1, 0.9, square(100.0))],
        class_names=[("best_1", 1, "lentil")],
    )
    weights = {r["image_id"]: r["estimated_weight_g"] for r in _items(spark, folder)}
    assert set(weights.values()) == {43.3}
    flagged = {r["image_id"]: r["reject_reason"] for r in inspection.validate_meals(spark, folder).collect()}
    assert flagged == {"M0": None, "M1": "plate_out_of_range", "M2": "plate_out_of_range", "M3": None,
                       "M4": "plate_out_of_range"}


def test_gallery_paging(spark):
    items = [(f"IMG_{i:02d}", "U", "2026-03-01 12:00:00", f"data/annotated/annotated_{i}.png", "lentil",
              1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 50.0, "lentil") for i in range(25)]
    folder = write_tables(spark, nutrition_items=items)
    first = dashboard.gallery_page(spark, folder, 10).collect()
    assert [r["rank"] for r in first] == list(range(1, 11))
    more = dashboard.gallery_page(spark, folder, 20).collect()
    assert [tuple(r) for r in more[:10]] == [tuple(r) for r in first]
    assert tuple(dashboard.gallery_remaining(spark, folder, 10).first()) == (25, 15, 10)
    assert tuple(dashboard.gallery_remaining(spark, folder, 20).first()) == (25, 5, 5)
    page3 = dashboard.gallery_single_page(spark, folder, 3, 10).collect()
    assert [r["rank"] for r in page3] == [21, 22, 23, 24, 25]
    assert dashboard.gallery_single_page(spark, folder, 4, 10).count() == 0


def test_folder_scan_is_case_blind_and_flat(spark):
    files = [(p, T0, 10) for p in ["f/a.png", "f/B.PNG", "f/t.txt", "f/sub/n.png", "f/_x.jpeg", "g/c.jpg"]]
    folder = write_tables(spark, photo_files=files)
    got = {r["name"] for r in photos.scan_photos(spark, folder, "f/").collect()}
    assert got == {"a.png", "B.PNG", "_x.jpeg"}
    assert photos.scan_photos(spark, folder, "nowhere").count() == 0


def test_text_timestamps_of_the_old_store(spark):
    row = ["IMG_1", "U", None, "data/annotated/annotated_a.png", "lentil", 12.300000190734863, 1.0, 1.0, 1.0, 1.0,
           1.0, 1.0, 1.0, 0.15000000596046448, "lentil"]
    rows = []
    for i, ts in enumerate(["2026-03-01 12:00:00", "None", "2026-03-01 12:00:00.250000", "2026-02-30 10:00:00"]):
        r = list(row)
        r[0], r[2] = f"IMG_{i}", ts
        rows.append(tuple(r))
    folder = write_tables(spark, nutrition_items=rows)
    out = dashboard.import_legacy_items(spark, folder).collect()
    assert {r["image_id"]: r["timestamp"] for r in out} == {
        "IMG_0": dt.datetime(2026, 3, 1, 12), "IMG_1": None,
        "IMG_2": dt.datetime(2026, 3, 1, 12, 0, 0, 250000), "IMG_3": None}
    assert {r["estimated_weight_g"] for r in out} == {12.3}
    assert {r["nutrition_density"] for r in out} == {0.2}
    assert {r["sugars_g"] for r in out} == {1.0}


def test_deep_pages_rank_in_parallel_like_the_top_pages(spark):
    from platewise.operators import reports
    from platewise.plans.context import Tables
    from tests.conftest import tables_dir

    items = Tables(spark, tables_dir("odd")).nutrition_items
    for page in (1, 2, 7):
        top = [tuple(r) for r in reports.gallery_single_page(items, page, 10).collect()]
        deep = [tuple(r) for r in reports.gallery_single_page(items, page, 10, deep_page_start=0).orderBy("rank").collect()]
        assert top == deep and [r[0] for r in top] == list(range((page - 1) * 10 + 1, page * 10 + 1))
    ranked = reports.ranked_meals(items, num_partitions=5)
    assert sorted(r[0] for r in ranked.collect()) == list(range(1, reports.distinct_meals(items).count() + 1))


def test_long_gallery_uses_parallel_ranking_with_same_result(spark):
    from platewise.operators import reports
    from platewise.plans.context import Tables
    from tests.conftest import tables_dir

    items = Tables(spark, tables_dir("odd")).nutrition_items
    top = [tuple(r) for r in reports.gallery_page(items, 35).collect()]
    deep = [tuple(r) for r in reports.gallery_page(items, 35, deep_page_start=0).orderBy("rank").collect()]
    assert top == deep and len(top) == 35
