"""Declared schemas for every table the jobs read or write.

Nothing is inferred from data: readers pass these schemas explicitly.
"""

from __future__ import annotations

from pyspark.sql import types as T

POINT = T.StructType([
    T.StructField("x", T.FloatType()),
    T.StructField("y", T.FloatType()),
])
POLYGON = T.ArrayType(POINT)

#: Upload log: one row per logged meal photo.
MEAL_LOG = T.StructType([
    T.StructField("image_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("image_path", T.StringType()),
    T.StructField("plate_diameter_cm", T.DoubleType()),
])

#: One food region found by a model on a photo.
DETECTIONS = T.StructType([
    T.StructField("image_path", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("det_idx", T.IntegerType()),
    T.StructField("class_id", T.IntegerType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("polygon", POLYGON),
])

#: One inference run of one model on one photo.
PHOTO_RUNS = T.StructType([
    T.StructField("image_path", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("run_at", T.TimestampNTZType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
])

#: Listing of the photo store.
PHOTO_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampNTZType()),
    T.StructField("length", T.LongType()),
])

#: Stored pictures: one row per photo.
PHOTO_BYTES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("content", T.BinaryType()),
])

CLASS_NAMES = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("class_id", T.IntegerType()),
    T.StructField("food_item", T.StringType()),
])

#: Per-100 g nutrient fields of the food catalog, in catalog order.
CATALOG_MEASURES = ["cal_100g", "protein", "fat", "carbs", "sugars",
                    "cholesterol", "dietary_fiber", "nutrition_density"]

FOOD_CATALOG = T.StructType(
    [T.StructField("food_key", T.StringType()),
     T.StructField("density", T.DoubleType())]
    + [T.StructField(c, T.DoubleType()) for c in CATALOG_MEASURES]
    + [T.StructField("ingredients", T.ArrayType(T.StringType()))]
)

#: The nine item measures, in item-table order.
ITEM_MEASURES = ["estimated_weight_g", "calories", "protein_g", "fat_g", "carbs_g",
                 "sugars_g", "cholesterol_mg", "dietary_fiber_g", "nutrition_density"]

#: Which catalog field feeds which scaled nutrient (weight and score aside).
NUTRIENT_SOURCES = {
    "calories": "cal_100g",
    "protein_g": "protein",
    "fat_g": "fat",
    "carbs_g": "carbs",
    "sugars_g": "sugars",
    "cholesterol_mg": "cholesterol",
    "dietary_fiber_g": "dietary_fiber",
}

#: The columns a dashboard shows for each item.
DISPLAY_COLUMNS = ["food_item"] + ITEM_MEASURES + ["ingredients"]

#: The item table: the 15 columns of the original store, then the model,
#: region index, source photo and whether the food was found in the catalog.
ITEMS = T.StructType(
    [T.StructField("image_id", T.StringType()),
     T.StructField("user_id", T.StringType()),
     T.StructField("timestamp", T.TimestampNTZType()),
     T.StructField("image_path", T.StringType()),
     T.StructField("food_item", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in ITEM_MEASURES]
    + [T.StructField("ingredients", T.StringType()),
       T.StructField("model_name", T.StringType()),
       T.StructField("det_idx", T.IntegerType()),
       T.StructField("source_path", T.StringType()),
       T.StructField("catalog_hit", T.BooleanType())]
)
ITEM_COLUMNS = [f.name for f in ITEMS.fields]
STORE_COLUMNS = ITEM_COLUMNS[:15]

#: The older item store export (text timestamps, float32-widened measures).
LEGACY_ITEMS = T.StructType(
    [T.StructField("image_id", T.StringType()),
     T.StructField("user_id", T.StringType()),
     T.StructField("timestamp", T.StringType()),
     T.StructField("image_path", T.StringType()),
     T.StructField("food_item", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in ITEM_MEASURES]
    + [T.StructField("ingredients", T.StringType())]
)

#: The oldest export: the item columns that predate sugars, cholesterol and fibre.
LEGACY_ITEMS_V1 = T.StructType(
    [f for f in LEGACY_ITEMS.fields if f.name not in ("sugars_g", "cholesterol_mg", "dietary_fiber_g")])

#: The JSON object exchanged for one item by the analysis step.
ITEM_JSON_FIELDS = ["food_item"] + ITEM_MEASURES + ["ingredients", "annotated_path"]
ITEM_JSON = T.ArrayType(T.StructType(
    [T.StructField("food_item", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in ITEM_MEASURES]
    + [T.StructField("ingredients", T.StringType()),
       T.StructField("annotated_path", T.StringType())]
))
