"""Item store semantics and the streaming jobs, on the small tables."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from platewise.plans import batch
from platewise.plans.context import Tables
from platewise.operators.items import items_for_log
from platewise.schemas import ITEMS
from platewise.sources import item_store
from tests.conftest import as_multiset, tables_dir


def _fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="platewise-"), name)


def test_append_twice_doubles_rows(spark):
    d = tables_dir("sf0.001")
    items = batch.build_items(spark, d)
    store = _fresh("items")
    item_store.write_items(items, store)
    item_store.write_items(items, store)
    back = item_store.read_items(spark, store)
    assert back.schema == ITEMS
    once = as_multiset(items.collect())
    assert as_multiset(back.collect()) == once + once


def test_replace_keeps_other_models_and_empties(spark):
    d = tables_dir("sf0.001")
    t = Tables(spark, d)
    store = _fresh("items")
    for model in ("best_1", "best_2"):
        item_store.replace_model_items(items_for_log(t.meal_log, t.photo_sets(model), t.nutrition), store, model)
    before = as_multiset(item_store.read_items(spark, store).where(F.col("model_name") == "best_1").collect())
    empty = items_for_log(t.meal_log.where(F.lit(False)), t.photo_sets("best_2"), t.nutrition)
    item_store.replace_model_items(empty, store, "best_2")
    back = item_store.read_items(spark, store)
    assert back.where(F.col("model_name") == "best_2").count() == 0
    assert as_multiset(back.where(F.col("model_name") == "best_1").collect()) == before


def test_clear_and_missing_store(spark):
    store = _fresh("items")
    assert item_store.read_items(spark, store).count() == 0
    assert item_store.clear_items(spark, store) is False
    assert not item_store.exists(spark, store)
    item_store.write_items(batch.build_items(spark, tables_dir("sf0.001")), store)
    assert item_store.clear_items(spark, store) is True
    back = item_store.read_items(spark, store)
    assert back.count() == 0 and back.schema == ITEMS and item_store.exists(spark, store)


def test_estimate_nutrition_records_dropped_photos(spark):
    d = tables_dir("odd")
    store = _fresh("items")
    rows = batch.estimate_nutrition(spark, d, store=store)
    assert rows.count() == batch.build_items(spark, d).count()
    dropped = item_store.read_dropped_photos(spark, store)
    assert dropped.count() > 0


def test_results_do_not_depend_on_partitioning(spark):
    d = tables_dir("odd")
    base = Counter(tuple(r) for r in batch.calories_by_food_from_log(spark, d).collect())
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        again = Counter(tuple(r) for r in batch.calories_by_food_from_log(spark, d).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert base == again
    total = sum(v for _, v in base)
    assert abs(total - batch.nutrient_totals_from_log(spark, d).first()["total_calories"]) < 1e-6
