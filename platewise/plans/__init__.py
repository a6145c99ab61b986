"""Table-level jobs: each reads the tables it needs from a folder and returns a DataFrame.

Every job takes ``(spark, tables_dir, **parameters)``; ``tables_dir`` holds one
Parquet dataset per table (``meal_log.parquet``, ``detections.parquet``, ...).
"""
