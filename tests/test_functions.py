"""Column functions: exact rounding, outline areas, plate defaults and the golden portions."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from platewise.functions.geometry import polygon_area, snap_polygon
from platewise.functions.nutrition import default_plate
from platewise.functions.rounding import exact_sum1, round1, tenths
from platewise.plans import batch
from tests.builders import L_SHAPE, T0, square, write_tables


def test_rounding_known_ties(spark):
    values = [0.15, 0.25, 0.35, 0.45, -0.15, -0.25, 1.25, 2.5, 0.05, -0.04, 0.0, 266.79998779296875]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round1("x")).collect()]
    assert got == [round(v, 1) for v in values]
    assert math.copysign(1.0, got[values.index(-0.04)]) == -1.0


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False),
                          st.integers(min_value=-200000, max_value=200000).map(lambda k: k / 100.0),
                          st.integers(min_value=-4000, max_value=4000).map(lambda k: k / 4.0)),
                min_size=1, max_size=60))
def test_rounding_equals_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round1("x")).collect()]
    assert got == [round(v, 1) for v in values]


def test_rounding_special_values(spark):
    df = spark.createDataFrame([(float("nan"),), (float("inf"),), (None,), (1e300,)], "x double")
    got = [r[0] for r in df.select(round1("x")).collect()]
    assert math.isnan(got[0]) and got[1] == float("inf") and got[2] is None and got[3] == 1e300
    assert [r[0] for r in df.select(tenths("x")).collect()] == [None] * 4


def test_exact_sum_ignores_order_and_partitioning(spark):
    values = [0.1] * 37 + [0.35, 12.300000190734863, 1e-9, 7.25]
    expected = sum(int(round(round(v, 1) * 10)) for v in values) / 10.0
    for parts in (1, 3, 7):
        df = spark.createDataFrame([(v,) for v in values], "x double").repartition(parts)
        assert df.agg(exact_sum1("x")).first()[0] == expected


def test_polygon_area_golden(spark):
    rows = [
        (square(100.0),),
        (L_SHAPE,),
        ([{"x": 0.9, "y": 0.9}, {"x": 10.9, "y": 0.2}, {"x": 0.1, "y": 10.9}],),
        ([{"x": 0.0, "y": 0.0}, {"x": 10.0, "y": 10.0}, {"x": 10.0, "y": 0.0}, {"x": 0.0, "y": 10.0}],),
        ([{"x": 1.0, "y": 1.0}, {"x": 5.0, "y": 5.0}],),
        ([],),
        (None,),
    ]
    df = spark.createDataFrame(rows, "polygon array<struct<x:float,y:float>>")
    assert [r[0] for r in df.select(polygon_area("polygon")).collect()] == [10000.0, 1200.0, 50.0, 0.0, 0.0,
                                                                           0.0, 0.0]


def test_snap_truncates_toward_zero(spark):
    df = spark.createDataFrame([([{"x": 3.75, "y": -0.5}, {"x": -2.25, "y": 7.0}],)],
                               "polygon array<struct<x:float,y:float>>")
    assert [tuple(v) for v in df.select(snap_polygon("polygon")).first()[0]] == [(3, 0), (-2, 7)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(-500, 500), st.integers(-500, 500)), min_size=3, max_size=12),
       st.integers(0, 11), st.integers(-300, 300), st.integers(-300, 300))
def test_area_invariant_under_reverse_rotate_translate(spark, ring, shift, dx, dy):
    def poly(points):
        return [{"x": float(x), "y": float(y)} for x, y in points]

    k = shift % len(ring)
    variants = [ring, ring[::-1], ring[k:] + ring[:k], [(x + dx, y + dy) for x, y in ring]]
    df = spark.createDataFrame([(poly(v),) for v in variants], "polygon array<struct<x:float,y:float>>")
    areas = {r[0] for r in df.select(polygon_area("polygon")).collect()}
    assert len(areas) == 1


def test_default_plate(spark):
    df = spark.createDataFrame([(None,), (0.0,), (-0.0,), (float("nan"),), (-26.0,), (5.5,), (60.0,), (24.3,)],
                               "p double")
    assert [r[0] for r in df.select(default_plate("p")).collect()] == [26.0, 26.0, 26.0, 26.0, -26.0, 5.5,
                                                                      60.0, 24.3]


def test_golden_portions(spark):
    """Worked by hand from the formulas: weight, the seven nutrients and the score."""
    folder = write_tables(
        spark,
        meal_log=[("M1", "U", T0, "p/lentil.png", 26.0), ("M2", "U", T0, "p/skewer.png", 25.0),
                  ("M3", "U", T0, "p/plum.png", 50.0), ("M4", "U", T0, "p/mystery.png", None)],
        detections=[("p/lentil.png", "best_1", 0, 1, 0.9, square(100.0)),
                    ("p/skewer.png", "best_1", 0, 2, 0.9, square(100.0)),
                    ("p/plum.png", "best_1", 0, 3, 0.9, L_SHAPE),
                    ("p/mystery.png", "best_1", 0, 4, 0.9, square(100.0))],
        class_names=[("best_1", 1, "Lentil"), ("best_1", 2, "skewer"), ("best_1", 3, "plum"),
                     ("best_1", 4, "mystery")],
    )
    rows = {r["image_id"]: r for r in batch.build_items(spark, folder).collect()}
    measures = ["estimated_weight_g", "calories", "protein_g", "fat_g", "carbs_g", "sugars_g",
                "cholesterol_mg", "dietary_fiber_g", "nutrition_density"]
    assert [rows["M1"][m] for m in measures] == [43.3, 60.6, 3.9, 0.2, 8.7, 0.9, 0.4, 3.0, 64.0]
    assert [rows["M2"][m] for m in measures] == [35.0, 73.5, 5.6, 4.9, 1.4, 0.7, 21.7, 0.7, 41.0]
    assert [rows["M3"][m] for m in measures] == [12.0, 5.4, 0.1, 0.0, 1.3, 1.1, 0.0, 0.2, 58.0]
    assert [rows["M4"][m] for m in measures] == [21.6, 17.3, 0.6, 0.4, 2.6, 0.9, 1.1, 0.4, 33.0]
    assert rows["M4"]["catalog_hit"] is False and rows["M4"]["food_item"] == "mystery"
    assert rows["M1"]["image_path"] == "data/annotated/annotated_lentil.png"
    assert rows["M1"]["source_path"] == "p/lentil.png"
    assert rows["M4"]["ingredients"] == "assorted"
