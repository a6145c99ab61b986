"""Command line: run the batch job, the incremental ingest or print dashboard figures.

Examples::

    python -m platewise estimate --tables /data/nutrition --store /data/items --model best_1
    python -m platewise ingest --log /data/meal_log --tables /data/nutrition --out /data/items_stream \\
        --checkpoint /data/checkpoints/ingest
    python -m platewise totals --log /data/meal_log --tables /data/nutrition --state /data/state/totals
    python -m platewise dashboard --store /data/items --model best_1
    python -m platewise clear --store /data/items
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from platewise.operators import reports
from platewise.plans import batch
from platewise.session import build_session
from platewise.sources import item_store
from platewise.streaming import ingest


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="platewise", description=__doc__.splitlines()[0])
    p.add_argument("--master", default=None, help="Spark master (default: the environment's)")
    sub = p.add_subparsers(dest="command", required=True)

    est = sub.add_parser("estimate", help="meal log + stored detections -> item table")
    est.add_argument("--tables", required=True)
    est.add_argument("--store", required=True)
    est.add_argument("--model", default="best_1")
    est.add_argument("--log", default=None, help="folder of CSV meal logs (default: the meal_log table)")
    est.add_argument("--append", action="store_true", help="append instead of replacing the model's rows")

    ing = sub.add_parser("ingest", help="process meal-log files not yet seen, then stop")
    ing.add_argument("--log", required=True)
    ing.add_argument("--tables", required=True)
    ing.add_argument("--out", required=True)
    ing.add_argument("--checkpoint", required=True)
    ing.add_argument("--model", default="best_1")
    ing.add_argument("--quarantine", default=None, help="folder for log lines that do not fit the schema")

    tot = sub.add_parser("totals", help="update the running dashboard totals from new log files and print them")
    tot.add_argument("--log", required=True)
    tot.add_argument("--tables", required=True)
    tot.add_argument("--state", required=True)
    tot.add_argument("--model", default="best_1")

    dash = sub.add_parser("dashboard", help="print the headline figures of the item table")
    dash.add_argument("--store", required=True)
    dash.add_argument("--model", default=None, help="only this model's rows")

    clr = sub.add_parser("clear", help="empty the item table, keeping it")
    clr.add_argument("--store", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    existing = SparkSession.getActiveSession()
    spark = existing or build_session(args.master)
    if args.command == "estimate":
        rows = batch.estimate_nutrition(spark, args.tables, model=args.model, store=args.store, log_dir=args.log,
                                        mode="append" if args.append else "replace")
        print(f"stored {rows.count()} item rows for {args.model} in {args.store}")
    elif args.command == "ingest":
        ingest.ingest_new_meals(spark, args.log, args.tables, args.out, args.checkpoint, model=args.model,
                                quarantine=args.quarantine)
        print(f"{ingest.read_ingested(spark, args.out).count()} item rows in {args.out}")
    elif args.command == "totals":
        ingest.stream_nutrient_totals(spark, args.log, args.tables, args.state, model=args.model)
        ingest.read_stream_totals(spark, args.state).show(truncate=False, vertical=True)
    elif args.command == "dashboard":
        items = item_store.read_items(spark, args.store)
        if args.model:
            items = items.where(F.col("model_name") == F.lit(args.model))
        reports.format_metrics(reports.dashboard_headline(items)).show(truncate=False, vertical=True)
    elif args.command == "clear":
        print("cleared" if item_store.clear_items(spark, args.store) else "no item table at that location")
    if existing is None:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
