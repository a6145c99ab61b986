"""Lazy access to the input tables of one folder, with checked dimensions."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from platewise.operators.catalog import class_nutrition
from platewise.operators.detections import DEFAULT_THRESHOLD, photo_detection_sets, photo_items
from platewise.sources.tables import load_catalog, load_class_names, read_table


class Tables:
    """The tables of ``tables_dir``; dimensions are validated on first use."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.dir, name)

    @property
    def meal_log(self) -> DataFrame:
        return self.read("meal_log")

    @property
    def detections(self) -> DataFrame:
        return self.read("detections")

    @property
    def photo_runs(self) -> DataFrame:
        return self.read("photo_runs")

    @property
    def photo_files(self) -> DataFrame:
        return self.read("photo_files")

    @property
    def photo_contents(self) -> DataFrame:
        """The stored pictures: image_path and content."""
        return self.read("photo_bytes").withColumnRenamed("path", "image_path")

    @property
    def nutrition_items(self) -> DataFrame:
        return self.read("nutrition_items")

    @property
    def nutrition_items_v1(self) -> DataFrame:
        return self.read("nutrition_items_v1")

    @cached_property
    def class_names(self) -> DataFrame:
        return load_class_names(self.read("class_names"))

    @cached_property
    def catalog(self) -> DataFrame:
        return load_catalog(self.read("food_catalog"))

    @cached_property
    def nutrition(self) -> DataFrame:
        """Per (model, class): food name and catalog values (small, broadcast)."""
        return class_nutrition(self.class_names, self.catalog)

    def photo_items(self, model, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
        """One row per kept detection of usable photos, with catalog values."""
        return photo_items(self.detections, self.nutrition, model, threshold)

    def photo_sets(self, model, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
        """One row per usable photo with the array of its kept detections."""
        return photo_detection_sets(self.detections, self.nutrition, model, threshold)
