"""platewise: meal-photo nutrition analytics on Apache Spark.

Turns a log of meal photos and the segmentation regions found on them into a
table of food items with weight and nutrients, and answers the dashboard
questions asked of that table (totals, per-meal summaries, calories by food,
paged meal galleries).  Every step is a DataFrame transformation, so the same
code runs on a laptop and on a cluster.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
