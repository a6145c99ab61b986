"""The hot-key split gives the plain join's answer, and the plans have the wanted shape."""

from __future__ import annotations

from pyspark.sql import functions as F

from platewise.operators.skew import frequent_keys, hot_key_join
from platewise.plans import batch, dashboard
from tests.conftest import as_multiset, tables_dir


def test_hot_key_join_equals_plain_join(spark):
    # Made-up rows: key 'hot' holds most rows, 'wide' has too many elements to broadcast.
    big = spark.createDataFrame([("hot", i) for i in range(50)] + [("wide", i) for i in range(20)]
                                + [("cold", 1), ("none", 2), (None, 3)], "k string, v int")
    nested = spark.createDataFrame([("hot", [1, 2]), ("wide", list(range(30))), ("cold", [7])],
                                   "k string, arr array<int>")
    got = hot_key_join(big, nested, "k", "arr", min_rows=10, max_hot_keys=5, max_elements=10)
    want = big.join(nested, ["k"], "inner")
    assert as_multiset(got.select("k", "v", "arr").collect()) == as_multiset(want.select("k", "v", "arr").collect())
    assert {r[0] for r in frequent_keys(big, "k", min_rows=10).collect()} == {"hot", "wide"}


def test_items_with_hot_photos_split_off_equal_the_plain_path(spark):
    d = tables_dir("odd")
    split = batch.build_items(spark, d, skew={"min_rows": 3, "max_hot_keys": 50, "max_elements": 4})
    plain = batch.build_items(spark, d, skew={"min_rows": 10 ** 9})
    assert as_multiset(split.collect()) == as_multiset(plain.collect())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = _plan(batch.calories_by_food_from_log(spark, tables_dir("sf0.001")))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "detections" in line]
    assert scans and all("EqualTo(model_name,best_1)" in s and "GreaterThan(confidence,0.25)" in s for s in scans)
    assert all("ReadSchema: struct<image_path:string,model_name:string,det_idx:int,class_id:int,"
               "confidence:double,polygon:" in s for s in scans)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    detail = dashboard.meal_detail(spark, tables_dir("sf0.001"), "IMG_1")
    scan = _plan(detail)
    assert "EqualTo(image_id,IMG_1)" in scan
    assert "user_id" not in scan.split("ReadSchema:")[1].split("\n")[0]


def test_dimensions_are_broadcast(spark):
    plan = batch.build_items(spark, tables_dir("sf0.001"))._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_no_python_after_inference_in_reports(spark):
    for df in (batch.headline_by_model(spark, tables_dir("sf0.001")),
               dashboard.dashboard_headline(spark, tables_dir("sf0.001"))):
        plan = _plan(df)
        assert "Python" not in plan


def test_hot_keys_are_capped_and_the_rest_still_joins(spark):
    # Made-up rows: twelve keys all above the row threshold, only five may be broadcast.
    big = spark.createDataFrame([(f"k{i}", j) for i in range(12) for j in range(6)], "k string, v int")
    nested = spark.createDataFrame([(f"k{i}", [i]) for i in range(12)], "k string, arr array<int>")
    assert frequent_keys(big, "k", min_rows=3, max_keys=5).count() == 5
    got = hot_key_join(big, nested, "k", "arr", min_rows=3, max_hot_keys=5, max_elements=10)
    assert as_multiset(got.select("k", "v", "arr").collect()) == as_multiset(
        big.join(nested, ["k"]).select("k", "v", "arr").collect())


def test_a_hot_key_too_large_to_broadcast_is_spread_over_tasks(spark):
    # Made-up rows: 'wide' holds nearly all rows and has too many elements to broadcast, 'long' too much text.
    big = spark.createDataFrame([("wide", i) for i in range(400)] + [("long", i) for i in range(40)]
                                + [("cold", 1), (None, 2)], "k string, v int")
    nested = spark.createDataFrame([("wide", ["a"] * 30), ("long", ["b" * 500]), ("cold", ["c"])],
                                   "k string, arr array<string>")
    changed = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        got = hot_key_join(big, nested, "k", "arr", min_rows=10, max_elements=10, max_chars=100)
        rows = got.withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted((r.k, r.v) for r in rows) == sorted((r.k, r.v) for r in big.collect() if r.k)
    tasks = [r.task for r in rows if r.k == "wide"]
    assert len(set(tasks)) > 3 and max(map(tasks.count, tasks)) < 300
