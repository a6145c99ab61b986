"""Dashboard figures over a stored item table.

All headline figures come from one aggregate pass.  Totals add the
one-decimal value of every row exactly (as whole tenths), so they do not
depend on row order or partitioning; means are computed from decimal sums for
the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.rounding import exact_mean, round1, with_rounded
from platewise.functions.text import one_decimal_text
from platewise.schemas import DISPLAY_COLUMNS
from platewise.session import checkpoint_root

#: Headline totals: output name and the item column it sums.
TOTALS = [
    ("total_calories", "calories"),
    ("total_protein_g", "protein_g"),
    ("total_fat_g", "fat_g"),
    ("total_sugars_g", "sugars_g"),
    ("total_cholesterol_mg", "cholesterol_mg"),
    ("total_fiber_g", "dietary_fiber_g"),
]
GALLERY_KEYS = ["image_id", "image_path", "user_id", "timestamp"]
#: Meals shown per gallery page.
PAGE_SIZE = 10
#: Pages reaching past this many meals are found by ranking every meal in parallel.
DEEP_PAGE_START = 100_000


def _with_tenths(items: DataFrame, columns) -> DataFrame:
    """Items plus, per column, its one-decimal rounding and whole tenths (staged projections)."""
    return with_rounded(items, {f"__r_{c}": F.col(c) for c in columns}, tenths_suffix="__t")


def _exact_total(column: str) -> Column:
    """Aggregate over ``_with_tenths`` output: the exact total of the roundings."""
    r, t = f"`__r_{column}`", f"`__r_{column}__t`"
    return F.expr(f"CASE WHEN max(CASE WHEN {t} IS NULL AND {r} IS NOT NULL THEN 1 ELSE 0 END) = 1 "
                  f"THEN sum({r}) ELSE coalesce(sum({t}), 0) / 10D END")


def _totals():
    return [_exact_total(src).alias(name) for name, src in TOTALS]


def _total_columns():
    return [src for _, src in TOTALS]


def meal_count(items: DataFrame) -> DataFrame:
    """Distinct non-null meal ids."""
    return items.agg(F.count_distinct("image_id").alias("meal_count"))


def nutrient_totals(items: DataFrame) -> DataFrame:
    """Exact totals of calories, protein, fat, sugars, cholesterol and fibre."""
    return _with_tenths(items, _total_columns()).agg(*_totals())


def avg_nutrition_density(items: DataFrame) -> DataFrame:
    """Mean density score over items (not meals), nulls skipped."""
    return items.agg(exact_mean("nutrition_density").alias("avg_nutrition_density"))


def dashboard_headline(items: DataFrame) -> DataFrame:
    """The eight headline figures in one pass."""
    return _with_tenths(items, _total_columns()).agg(
        F.count_distinct("image_id").alias("meal_count"),
        *_totals(),
        exact_mean("nutrition_density").alias("avg_nutrition_density"),
    )


def format_metrics(headline: DataFrame) -> DataFrame:
    """Headline figures as display text (one decimal; separators on totals)."""
    return headline.select(
        F.col("meal_count").cast("string").alias("meal_count_text"),
        *[one_decimal_text(F.col(name)).alias(
            "total_fiber_text" if name == "total_fiber_g" else f"{name}_text")
          for name, _ in TOTALS],
        one_decimal_text(round1("avg_nutrition_density"), grouping=False).alias("avg_nutrition_density_text"),
    )


def distinct_meals(items: DataFrame) -> DataFrame:
    """Distinct (image_id, image_path, user_id, timestamp) cards."""
    return items.select(*GALLERY_KEYS).distinct()


def _gallery_order():
    return [F.col(c).asc_nulls_first() for c in GALLERY_KEYS]


def gallery_page(items: DataFrame, n: int = PAGE_SIZE, deep_page_start: int | None = None) -> DataFrame:
    """The first ``n`` meals in gallery order, ranked from 1.

    Order: image_id, image_path, user_id, timestamp ascending (text by code
    point), nulls first.  Up to ``DEEP_PAGE_START`` meals the top ``n`` rows
    are taken in one step; beyond, they are cut from ``ranked_meals``.
    """
    limit = DEEP_PAGE_START if deep_page_start is None else deep_page_start
    if int(n) > limit:
        return ranked_meals(items).where(F.col("rank") <= F.lit(int(n)))
    top = distinct_meals(items).orderBy(*_gallery_order()).limit(int(n))
    return _ranked(top, 0)


def gallery_single_page(items: DataFrame, page: int = 1, size: int = PAGE_SIZE,
                        deep_page_start: int | None = None) -> DataFrame:
    """Page ``page`` (from 1) of ``size`` meals, with overall ranks.

    Early pages take the top ``page * size`` meals in one step; a page deep
    in a large store is cut from ``ranked_meals`` instead, so no task has to
    hold all the meals before it.
    """
    start = (int(page) - 1) * int(size)
    if start + int(size) > (DEEP_PAGE_START if deep_page_start is None else deep_page_start):
        ranked = ranked_meals(items)
        return (ranked.where((F.col("rank") > F.lit(start)) & (F.col("rank") <= F.lit(start + int(size))))
                .select("rank", *GALLERY_KEYS))
    rows = distinct_meals(items).orderBy(*_gallery_order()).offset(start).limit(int(size))
    return _ranked(rows, start)


def ranked_meals(items: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Every distinct meal with its rank in gallery order, ranked in parallel.

    Meals are range-partitioned in gallery order; each range numbers its own
    rows, and the per-range counts (one row per range) give each range's
    offset.  The ranged rows are stored, so that numbers and counts see the same
    ranges.  Only the counts table is ever brought into one task.
    """
    spark = items.sparkSession
    parts = int(num_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = (distinct_meals(items)
              .repartitionByRange(parts, *_gallery_order())
              .withColumn("_range", F.spark_partition_id()))
    checkpoint_root(spark)
    ranges = ranges.checkpoint()
    numbered = ranges.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_range").orderBy(*_gallery_order())))
    counts = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), ["_range"], "inner")
            .select((F.col("_offset") + F.col("_pos")).cast("int").alias("rank"), *GALLERY_KEYS))


def _ranked(rows: DataFrame, start: int) -> DataFrame:
    order = Window.orderBy(*_gallery_order())
    return rows.select((F.row_number().over(order) + F.lit(start)).cast("int").alias("rank"), *GALLERY_KEYS)


def gallery_remaining(items: DataFrame, n: int = PAGE_SIZE, page_size: int = PAGE_SIZE) -> DataFrame:
    """Total meals, meals not yet shown after ``n``, and the next page's size."""
    total = distinct_meals(items).agg(F.count(F.lit(1)).alias("total_meals"))
    remaining = F.greatest(F.col("total_meals") - F.lit(int(n)), F.lit(0))
    return total.select(
        "total_meals",
        remaining.cast("bigint").alias("remaining"),
        F.least(F.lit(int(page_size)), remaining).cast("bigint").alias("next_page"),
    )


def gallery_items(items: DataFrame, n: int = PAGE_SIZE) -> DataFrame:
    """Each card of the first page with every stored item carrying its id.

    The page holds at most ``n`` cards, so up to ``DEEP_PAGE_START`` cards it
    is broadcast; a reused id shows the merged items of all its meals on each
    of its cards.
    """
    cards = gallery_page(items, n).drop("rank")
    page = cards.select(F.col("image_id").alias("_card_id"), *[F.col(c).alias(f"_card_{c}") for c in GALLERY_KEYS])
    if int(n) <= DEEP_PAGE_START:
        page = F.broadcast(page)
    joined = items.join(page, items["image_id"] == page["_card_id"], "inner")
    return joined.select(*[F.col(f"_card_{c}").alias(c) for c in GALLERY_KEYS], *DISPLAY_COLUMNS)


def meal_detail(items: DataFrame, image_id: str) -> DataFrame:
    """The stored items of one meal id, in display layout."""
    return items.where(F.col("image_id") == F.lit(image_id)).select(*DISPLAY_COLUMNS)


def meal_summary(items: DataFrame) -> DataFrame:
    """Per meal id: item count, exact calorie total and mean density score."""
    return (_with_tenths(items.where(F.col("image_id").isNotNull()), ["calories"])
            .groupBy("image_id")
            .agg(F.count(F.lit(1)).alias("item_count"),
                 _exact_total("calories").alias("total_calories"),
                 exact_mean("nutrition_density").alias("avg_nutrition_density")))


def calories_by_food(items: DataFrame) -> DataFrame:
    """Exact calorie total per food name (compared exactly); null names dropped."""
    return (_with_tenths(items.where(F.col("food_item").isNotNull()), ["calories"])
            .groupBy("food_item")
            .agg(_exact_total("calories").alias("total_calories")))


def one_user(user_id: str = "user_id") -> Column:
    """User id without white space at the ends, in lower case."""
    return F.lower(F.regexp_replace(user_id, r"(?U)^\s+|\s+$", ""))


def weekly_user_report(items: DataFrame) -> DataFrame:
    """Each user's weeks, from Monday: meals, calories, the change from the week before, mean score and top food.

    Users are told apart as in ``daily_calories_by_user``; meals without a time have a null week.  The change is null
    unless the calendar week just before has items.  The top food has the most calories (ties: first by code point).
    """
    week = F.date_trunc("week", F.col("timestamp").cast("date").cast("timestamp_ntz")).cast("date")
    rows = _with_tenths(items, ["calories"]).withColumn("user", one_user()).withColumn("week", week)
    foods = (rows.groupBy("user", "week", "food_item").agg(F.sum("`__r_calories__t`").alias("tenths"))
             .groupBy("user", "week").agg(F.min(F.struct((-F.coalesce("tenths", F.lit(0))).alias("order"), "food_item"))
                                          .alias("top"), F.coalesce(F.sum("tenths"), F.lit(0)).alias("tenths"))
             .withColumnsRenamed({"user": "top_user", "week": "top_week"}))
    totals = rows.groupBy("user", "week").agg(F.count_distinct("image_id").alias("n_meals"),
                                              exact_mean("nutrition_density").alias("avg_nutrition_density"))
    joined = totals.join(foods, F.col("user").eqNullSafe(F.col("top_user")) & F.col("week").eqNullSafe(F.col("top_week")))
    before = Window.partitionBy("user").orderBy("week")
    change = F.when(F.lag("week").over(before) == F.date_sub("week", 7),
                    (F.col("tenths") - F.lag("tenths").over(before)) / 10.0)
    return joined.select(F.col("user").alias("user_id"), "week", "n_meals", (F.col("tenths") / 10.0).alias("total_calories"),
                         change.alias("calories_change"), "avg_nutrition_density", F.col("top.food_item").alias("top_food"))


def daily_calories_by_user(items: DataFrame) -> DataFrame:
    """Exact calorie total per user and calendar day of the meal's own, zoneless time.

    Users whose ids differ only in case or in white space at the ends are one; null ids are a user of their own, and
    so are blank ones.  Meals without a time have a null day.
    """
    return (_with_tenths(items, ["calories"])
            .groupBy(one_user().alias("user_id"), F.col("timestamp").cast("date").alias("day"))
            .agg(_exact_total("calories").alias("total_calories")))


def approx_meal_count(items: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct meal ids, for very large stores."""
    return items.agg(F.approx_count_distinct("image_id", relative_error).cast("double").alias("estimated_meals"))
