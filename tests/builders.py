"""Small tables built by the tests themselves (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from platewise import schemas

CATALOG_ROW_KEYS = ["food_key", "density", "cal_100g", "protein", "fat", "carbs", "sugars", "cholesterol",
                    "dietary_fiber", "nutrition_density", "ingredients"]

# Foods and values invented for the tests, so that portions are easy to work out by hand.
GOLDEN_CATALOG = [
    ("lentil", 0.8, 140.0, 9.0, 0.5, 20.0, 2.0, 1.0, 7.0, 64.0, ["lentil", "water"]),
    ("skewer", 0.7, 210.0, 16.0, 14.0, 4.0, 2.0, 62.0, 2.0, 41.0, ["skewer"]),
    ("plum", 0.5, 45.0, 0.5, 0.0, 11.0, 9.0, 0.0, 1.5, 58.0, ["plum"]),
    ("default", 0.4, 80.0, 3.0, 2.0, 12.0, 4.0, 5.0, 2.0, 33.0, ["assorted"]),
    ("plain", 0.5, 100.0, 1.0, 1.0, 1.0, None, None, None, None, None),
]

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def square(side: float, x0: float = 0.0, y0: float = 0.0):
    return [{"x": x0, "y": y0}, {"x": x0 + side, "y": y0}, {"x": x0 + side, "y": y0 + side},
            {"x": x0, "y": y0 + side}]


L_SHAPE = [{"x": 0.0, "y": 0.0}, {"x": 40.0, "y": 0.0}, {"x": 40.0, "y": 20.0}, {"x": 20.0, "y": 20.0},
           {"x": 20.0, "y": 40.0}, {"x": 0.0, "y": 40.0}]


def write_tables(spark, **tables) -> str:
    """Write the given row lists as Parquet tables in a fresh folder; returns the folder."""
    folder = tempfile.mkdtemp(prefix="platewise-tables-")
    declared = {
        "meal_log": schemas.MEAL_LOG, "detections": schemas.DETECTIONS, "photo_runs": schemas.PHOTO_RUNS,
        "photo_files": schemas.PHOTO_FILES, "photo_bytes": schemas.PHOTO_BYTES, "class_names": schemas.CLASS_NAMES,
        "food_catalog": schemas.FOOD_CATALOG, "nutrition_items": schemas.LEGACY_ITEMS,
    }
    declared["nutrition_items_v1"] = schemas.LEGACY_ITEMS_V1
    defaults = {"food_catalog": GOLDEN_CATALOG}
    for name, schema in declared.items():
        rows = tables.get(name, defaults.get(name, []))
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
