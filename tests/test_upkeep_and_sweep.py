"""Merging of streamed batches at any moment, and thresholds compared with runs at each of them."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from platewise.plans import batch
from platewise.plans.context import Tables
from tests.conftest import spark, tables_dir


@pytest.fixture(scope="module")
def items(spark):
    return batch.build_items(spark, tables_dir("odd")).limit(300).coalesce(1).cache()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sweep_is_what_runs_at_each_threshold_give(spark, folder):
    d = tables_dir(folder)
    photos = Tables(spark, d).meal_log.select("image_path").distinct().count()
    found = {(r["model_name"], r["threshold_pct"]): r for r in batch.confidence_sweep(spark, d).collect()}
    assert len(found) == 51
    assert {r["photos_with_items"] + r["photos_dropped"] + r["photos_empty"] for r in found.values()} == {photos}
    for model, percent in (("best_1", 10), ("best_1", 25), ("best_2", 55), ("best_3", 90)):
        run = batch.build_items(spark, d, model, percent / 100)
        n, calories, with_items = run.agg(F.count("*"), F.coalesce(F.sum("calories"), F.lit(0.0)),
                                          F.count_distinct("source_path")).first()
        row = found[model, percent]
        assert (row["n_items"], row["photos_with_items"]) == (n, with_items)
        assert row["total_calories"] == pytest.approx(calories)
