"""Random small tables (made up for the tests) against the DuckDB statement of the item rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from platewise.plans import batch
from tests.builders import write_tables
from tests.conftest import assert_same_rows

PATHS = ["p/a.png", "p/b.JPG", "q/a.png", "p/c.jpeg"]
NAMES = ["Lentil", "lentil", "lentil ", "egg", "apple", "mystery", "plain"]
coord = st.sampled_from([0.0, 0.25, 3.75, 10.5, 99.9, 250.0, -0.5])
polygon = st.one_of(st.none(), st.lists(st.fixed_dictionaries({"x": coord, "y": coord}), max_size=7))
plate = st.sampled_from([None, 0.0, float("nan"), 26.0, -26.0, 5.5, 24.3, 60.0])
confidence = st.sampled_from([None, 0.1, 0.24, 0.25, 0.26, 0.9])


@st.composite
def tables(draw):
    log = [(f"IMG_{draw(st.integers(0, 5))}", draw(st.sampled_from(["U1", " u1 ", None])),
            dt.datetime(2026, 3, 1) + dt.timedelta(minutes=draw(st.integers(0, 100))),
            draw(st.sampled_from(PATHS)), draw(plate)) for _ in range(draw(st.integers(0, 8)))]
    log += log[: draw(st.integers(0, 2))]
    dets = {}
    for _ in range(draw(st.integers(0, 10))):
        key = (draw(st.sampled_from(PATHS)), draw(st.sampled_from(["best_1", "best_2"])), draw(st.integers(0, 4)))
        dets[key] = key + (draw(st.integers(0, 7)), draw(confidence), draw(polygon))
    rows = list(dets.values())
    rows += rows[: draw(st.integers(0, 2))]
    names = [("best_1", i, NAMES[i % len(NAMES)]) for i in range(7)] + [("best_2", 0, "egg")]
    return log, rows, names


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(tables())
def test_items_match_sql_on_random_tables(spark, data):
    log, dets, names = data
    folder = write_tables(spark, meal_log=log, detections=dets, class_names=names)
    assert_same_rows(batch.build_items(spark, folder, skew={"min_rows": 2}), batch.ITEMS_FROM_LOG_SQL, folder)
    assert_same_rows(batch.calories_by_food_from_log(spark, folder), batch.CALORIES_BY_FOOD_FROM_LOG_SQL, folder)
