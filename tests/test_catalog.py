"""Catalog and class-name checks (the rows are made up for the tests)."""

from __future__ import annotations

import pytest

from platewise import schemas
from platewise.sources.tables import CatalogError, load_catalog, load_class_names
from tests.builders import GOLDEN_CATALOG


def _catalog(spark, rows):
    return spark.createDataFrame(rows, schemas.FOOD_CATALOG)


def test_catalog_fills_missing_values(spark):
    out = {r["food_key"]: r for r in load_catalog(_catalog(spark, GOLDEN_CATALOG)).collect()}
    assert out["plain"]["sugars"] == 0.0 and out["plain"]["nutrition_density"] == 0.0
    assert out["plain"]["ingredients"] == []
    assert out["lentil"]["cal_100g"] == 140.0


@pytest.mark.parametrize("rows", [
    GOLDEN_CATALOG + [GOLDEN_CATALOG[0]],
    [r for r in GOLDEN_CATALOG if r[0] != "default"],
    GOLDEN_CATALOG + [("default", 0.4, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, [])],
    GOLDEN_CATALOG + [("soup", None, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, [])],
])
def test_catalog_rejects_broken_tables(spark, rows):
    with pytest.raises(CatalogError):
        load_catalog(_catalog(spark, rows))


def test_catalog_size_is_bounded(spark):
    with pytest.raises(CatalogError):
        load_catalog(_catalog(spark, GOLDEN_CATALOG), max_rows=3)


def test_class_names_need_one_name_per_id(spark):
    ok = spark.createDataFrame([("best_1", 1, "lentil"), ("best_1", 1, "lentil"), ("best_1", 2, "egg")],
                               schemas.CLASS_NAMES)
    assert load_class_names(ok).count() == 2
    bad = spark.createDataFrame([("best_1", 1, "lentil"), ("best_1", 1, "Lentil")], schemas.CLASS_NAMES)
    with pytest.raises(CatalogError):
        load_class_names(bad)
