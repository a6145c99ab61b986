"""Jobs called again in one session: changed tables, other settings, awkward model names."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from platewise.functions.text import id_text, storage_text
from platewise.operators import reports
from platewise.plans import batch, dashboard
from platewise.plans.photos import register_photos_job
from platewise.schemas import FOOD_CATALOG, ITEMS
from platewise.sources import item_store
from platewise.sources.tables import CatalogError, read_table
from tests.builders import GOLDEN_CATALOG, T0, square, write_tables


def _item(model):
    return tuple({"model_name": model, "image_id": "M1"}.get(f.name) for f in ITEMS.fields)


def test_replaced_catalog_is_read_again(spark):
    folder = write_tables(spark, meal_log=[("M1", "U", T0, "a.png", 26.0)],
                          detections=[("a.png", "best_1", 0, 1, 0.9, square(100.0))], class_names=[("best_1", 1, "lentil")])
    before = batch.build_items(spark, folder).first()["calories"]
    richer = [(k, d, c * 10, *rest) for k, d, c, *rest in GOLDEN_CATALOG]
    spark.createDataFrame(richer, FOOD_CATALOG).write.mode("overwrite").parquet(f"{folder}/food_catalog.parquet")
    assert batch.build_items(spark, folder).first()["calories"] == pytest.approx(10 * before, abs=0.5)
    spark.createDataFrame(GOLDEN_CATALOG * 2, FOOD_CATALOG).write.mode("overwrite").parquet(f"{folder}/food_catalog.parquet")
    with pytest.raises(CatalogError):
        batch.build_items(spark, folder).first()


@pytest.mark.parametrize("model", ["a=b", "x#1", "50%"])
def test_replace_and_clear_with_awkward_names_and_dynamic_overwrite(spark, model):
    store = tempfile.mkdtemp(prefix="platewise-store-") + "/items"
    rows = spark.createDataFrame([_item(model)], ITEMS)
    item_store.write_items(rows, store)
    item_store.replace_model_items(rows, store, model)
    assert item_store.read_items(spark, store).count() == 1
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        assert item_store.clear_items(spark, store)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert item_store.read_items(spark, store).count() == 0


def test_zoneless_times_ignore_the_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 29, 2, 30, 5, 999999),), (None,)], "t timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        got = [tuple(r) for r in df.select(storage_text("t"), id_text("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [("2026-03-29 02:30:05", "20260329_023005"), (None, None)]


def test_registered_photos_reach_the_item_table(spark):
    folder = write_tables(spark, class_names=[("best_1", 1, "lentil")],
                          detections=[("data/a.png", "best_1", 0, 1, 0.9, square(100.0))],
                          photo_files=[("data/a.png", dt.datetime(2026, 3, 1, 9), 10)])
    log = tempfile.mkdtemp(prefix="platewise-log-") + "/log"
    new = register_photos_job(spark, read_table(spark, folder, "photo_files"), log, "data").collect()
    store = tempfile.mkdtemp(prefix="platewise-store-") + "/items"
    items = batch.estimate_nutrition(spark, folder, store=store, log_dir=log)
    assert [r["image_id"] for r in items.collect()] == [r["image_id"] for r in new] and len(new) == 1
    assert reports.meal_count(items).first()[0] == 1


def test_ranks_are_right_without_reused_shuffles(spark):
    items = spark.range(3000).select(*[
        (F.concat(F.lit("M"), F.col("id")) if f.name == "image_id" else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in ITEMS.fields])
    settings = {"spark.sql.exchange.reuse": "false", "spark.sql.execution.rangeExchange.sampleSizePerPartition": "2"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        ranks = [r["rank"] for r in reports.ranked_meals(items, 7).collect()]
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert sorted(ranks) == list(range(1, 3001))


def test_legacy_import_lands_beside_the_models(spark):
    row = ("M1", "U", "2026-03-01 12:00:00", "data/annotated/annotated_a.png", "lentil", *[1.0] * 9, "lentil")
    folder = write_tables(spark, nutrition_items=[row])
    store = tempfile.mkdtemp(prefix="platewise-store-") + "/items"
    item_store.write_items(spark.createDataFrame([_item("best_1")], ITEMS), store)
    assert dashboard.import_legacy_items(spark, folder, store).count() == 1
    stored = item_store.read_items(spark, store)
    assert sorted(str(r["model_name"]) for r in stored.collect()) == ["None", "best_1"]
