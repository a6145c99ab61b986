"""Jobs from pictures to items, in one run, as a stream and up to the dashboard.

The mask pictures are drawn by the tests.
"""

from __future__ import annotations

import datetime as dt
import random
import struct
import tempfile
import zlib

import pytest
from pyspark.sql import functions as F
from platewise.operators.inference import segment_photos
from platewise.operators.masks import mask_model, read_grey_png
from platewise.plans import batch
from platewise.sources import item_store
from tests.builders import write_tables
from tests.conftest import assert_same_rows, spark

CLASSES = [("best_1", 1, "lentil"), ("best_1", 2, "Plum"), ("best_1", 3, "unheard of"), ("best_2", 1, "lentil")]


def png(rows: list[list[int]]) -> bytes:
    def chunk(kind: bytes, data: bytes) -> bytes:
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))

    header = struct.pack(">IIBBBBB", len(rows[0]), len(rows), 8, 0, 0, 0, 0)
    data = zlib.compress(b"".join(b"\0" + bytes(r) for r in rows))
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", data) + chunk(b"IEND", b"")


def picture(draw: random.Random, values=(1, 2, 3)) -> list[list[int]]:
    return [[draw.choice([255, 255, *values]) for _ in range(6)] for _ in range(5)]


def plain_regions(rows: list[list[int]]) -> list[tuple]:
    """Class, confidence and outline of each grey value, by looking at every pixel."""
    found = []
    for value in sorted({v for row in rows for v in row} - {255}):
        cells = [(x, y) for y, row in enumerate(rows) for x, v in enumerate(row) if v == value]
        x0, x1 = min(x for x, _ in cells), max(x for x, _ in cells) + 1
        y0, y1 = min(y for _, y in cells), max(y for _, y in cells) + 1
        corners = [(x0, y0), (x1, y0), (x1, y1), (x0, y1)]
        found.append((value, len(cells) / ((x1 - x0) * (y1 - y0)), [{"x": x * 20.0, "y": y * 20.0} for x, y in corners]))
    return found


@pytest.fixture(scope="module")
def case(spark):
    """Tables with 60 pictures, some unusable, some with an unknown class, and one photo that most meals share."""
    draw = random.Random(5)
    pictures = {f"p/{i}.png": picture(draw, (1, 2, 3) if i % 7 else (1, 2, 9)) for i in range(60)}
    contents = {path: png(rows) for path, rows in pictures.items()}
    contents |= {"p/cut.png": contents["p/1.png"][:-6], "p/none.png": None, "p/empty.png": b"", "p/text.png": b"no picture"}
    paths = [*contents, "p/absent.png"]
    meals = [(f"M{i}", draw.choice(["U", " u ", None]), dt.datetime(2026, 3, 1 + i % 9), draw.choice([*paths, *["p/1.png"] * 60]),
              draw.choice([26.0, None, 30.0])) for i in range(400)]
    meals += meals[:20]
    detections = [(path, "best_1", i, *found) for path, rows in pictures.items() for i, found in enumerate(plain_regions(rows))]
    folder = write_tables(spark, meal_log=meals, class_names=CLASSES, detections=detections,
                          photo_bytes=[(p, None if c is None else bytearray(c)) for p, c in contents.items()])
    return folder, meals, contents


def test_pictures_to_items(spark, case):
    folder, meals, contents = case
    store = f"{tempfile.mkdtemp(prefix='platewise-items-')}/items"
    batch.photos_to_items(spark, folder, model="best_2", store=store)
    other = item_store.read_items(spark, store).where("model_name = 'best_2'").count()
    for _ in range(2):
        items = batch.photos_to_items(spark, folder, store=store)
        assert_same_rows(items, batch.ITEMS_FROM_LOG_SQL, folder)
    assert item_store.read_items(spark, store).where("model_name = 'best_2'").count() == other
    failed = {r["image_path"]: r["error"] for r in item_store.read_failed_photos(spark, store).where("model_name = 'best_1'").collect()}
    logged = {m[3] for m in meals}
    assert failed.keys() == logged & {"p/cut.png", "p/none.png", "p/empty.png", "p/text.png", "p/absent.png"}
    assert failed["p/absent.png"] == "file not found: p/absent.png"
    dropped = item_store.read_dropped_photos(spark, store).where("model_name = 'best_1'").collect()
    assert dropped and all(r["class_ids"] == [9] for r in dropped)


def test_photos_are_spread_over_tasks(spark, case):
    folder, _, _ = case
    contents = spark.read.parquet(f"{folder}/photo_bytes.parquet").withColumnRenamed("path", "image_path")
    photos = spark.read.parquet(f"{folder}/meal_log.parquet")
    done = segment_photos(photos, mask_model, contents=contents, num_partitions=8)
    tasks = done.select(F.spark_partition_id().alias("task")).distinct().count()
    assert tasks > 4


@pytest.mark.parametrize("change", [lambda b: b[:-1], lambda b: b[:20], lambda b: b"x" + b, lambda b: b.replace(b"IEND", b"IENX"),
                                    lambda b: b[:45] + b"\0" + b[46:]])
def test_unusable_pictures(change):
    good = png([[1, 255], [255, 2]])
    assert read_grey_png(good).tolist() == [[1, 255], [255, 2]]
    with pytest.raises(ValueError):
        read_grey_png(change(good))


def refuse(model_name: str):
    """A model that must not be asked about any photo: made to show that a second run segments nothing."""
    def run(photos):
        raise AssertionError("no photo should be segmented again")

    return run


def box(x0: float, y0: float, x1: float, y1: float) -> list[dict]:
    return [{"x": float(x), "y": float(y)} for x, y in ((x0, y0), (x1, y0), (x1, y1), (x0, y1))]


def test_model_agreement(spark):
    T, ok = dt.datetime(2026, 3, 1), ("ok", None)
    runs = [("a", "best_1", *ok, T, 100, 100), ("a", "best_2", *ok, T, 200, 200), ("b", "best_1", *ok, T, 100, 100),
            ("b", "best_2", "error", "x", T, None, None), ("c", "best_1", *ok, T, 100, 0), ("c", "best_2", "empty", None, T, 100, 100)]
    detections = [("a", "best_1", 0, 1, 0.9, box(0, 0, 40, 40)), ("a", "best_1", 1, 2, 0.9, box(60, 60, 90, 90)),
                  ("a", "best_1", 2, 2, 0.9, None), ("a", "best_1", 3, 2, 0.2, box(0, 0, 40, 40)),
                  ("a", "best_2", 0, 5, 0.9, box(0, 0, 80, 80)), ("a", "best_2", 1, 1, 0.9, box(0, 0, 80, 80)),
                  ("b", "best_1", 0, 1, 0.9, box(0, 0, 40, 40)), ("c", "best_1", 0, 1, 0.9, box(0, 0, 40, 40))]
    folder = write_tables(spark, photo_runs=runs, detections=detections,
                          class_names=[*CLASSES, ("best_2", 5, "PLUM")])
    got = {(r["food_a"], r["food_b"]): r["n_regions"] for r in batch.model_agreement(spark, folder).collect()}
    # Equal overlap: the lower det_idx, a plum, is the partner.
    assert got == {("lentil", "plum"): 1, ("plum", None): 2, ("lentil", None): 1}


def test_dropped_photos_are_listed_once_for_each_model(spark):
    T = dt.datetime(2026, 3, 1)
    folder = write_tables(spark, class_names=CLASSES, meal_log=[("M1", "U", T, "a", 26.0)] * 2,
                          detections=[("a", m, 0, 8, 0.9, None) for m in ("best_1", "best_2")]
                          + [("a", "best_1", 1, 7, 0.9, None), ("unlogged", "best_1", 0, 8, 0.9, None)])
    store = f"{tempfile.mkdtemp(prefix='platewise-items-')}/items"
    assert item_store.read_dropped_photos(spark, store).count() == 0
    for model, mode in (("best_1", "replace"), ("best_2", "replace"), ("best_1", "append")):
        batch.estimate_nutrition(spark, folder, model, store, mode)
    rows = sorted(tuple(r) for r in item_store.read_dropped_photos(spark, store).collect())
    assert rows == [("best_1", "a", [7, 8]), ("best_2", "a", [8])]
