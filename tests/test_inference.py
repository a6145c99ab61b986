"""Inference plumbing with a deterministic test segmenter over tiny PNG files.

The photos are flat-coloured rectangles written here; the segmenter maps each
colour to a class and returns its bounding rectangle.  This checks the job
around the model (distinct photos, reading bytes in tasks, failure
isolation, output layout), not any model's accuracy.
"""

from __future__ import annotations

import os
import struct
import tempfile
import zlib

import pytest

from platewise.functions.geometry import polygon_area
from platewise.operators.inference import Region, Segmentation, detection_rows, run_rows, segment_photos
from platewise.sources.photos import list_folder

BACKGROUND = (255, 255, 255)
COLOURS = {(200, 0, 0): 1, (0, 200, 0): 2}


def write_png(path: str, width: int, height: int, rects) -> None:
    """A truecolour PNG with filled rectangles (x, y, w, h, rgb) on white."""
    pixels = [[BACKGROUND] * width for _ in range(height)]
    for x, y, w, h, rgb in rects:
        for yy in range(y, y + h):
            for xx in range(x, x + w):
                pixels[yy][xx] = rgb
    raw = b"".join(b"\x00" + bytes(c for px in row for c in px) for row in pixels)

    def chunk(kind: bytes, data: bytes) -> bytes:
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))

    header = struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    with open(path, "wb") as handle:
        handle.write(b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw))
                     + chunk(b"IEND", b""))


def read_png(data: bytes):
    if not data.startswith(b"\x89PNG\r\n\x1a\n"):
        raise ValueError("cannot identify image file")
    pos, idat, width, height = 8, b"", 0, 0
    while pos < len(data):
        length = struct.unpack(">I", data[pos:pos + 4])[0]
        kind, body = data[pos + 4:pos + 8], data[pos + 8:pos + 8 + length]
        if kind == b"IHDR":
            width, height = struct.unpack(">II", body[:8])
        elif kind == b"IDAT":
            idat += body
        pos += 12 + length
    raw = zlib.decompress(idat)
    stride = width * 3 + 1
    rows = [raw[r * stride + 1:(r + 1) * stride] for r in range(height)]
    return width, height, rows


class ColourSegmenter:
    """Each known colour becomes one region: its bounding rectangle."""

    def __init__(self, model_name: str):
        self.model_name = model_name

    def __call__(self, photos):
        out = []
        for photo in photos:
            width, height, rows = read_png(photo.read())
            boxes = {}
            for y, row in enumerate(rows):
                for x in range(width):
                    rgb = tuple(row[3 * x:3 * x + 3])
                    if rgb in COLOURS:
                        x0, y0, x1, y1 = boxes.get(rgb, (x, y, x, y))
                        boxes[rgb] = (min(x0, x), min(y0, y), max(x1, x + 1), max(y1, y + 1))
            regions = [Region(COLOURS[rgb], 0.9 if COLOURS[rgb] == 1 else 0.8,
                              [(x0, y0), (x1, y0), (x1, y1), (x0, y1)])
                       for rgb, (x0, y0, x1, y1) in boxes.items()]
            out.append(Segmentation(regions, width, height))
        return out


def colour_segmenter(model_name: str) -> ColourSegmenter:
    return ColourSegmenter(model_name)


def broken_factory(model_name: str):
    raise FileNotFoundError(f"weights for {model_name} are missing")


@pytest.fixture(scope="module")
def photo_dir():
    folder = tempfile.mkdtemp(prefix="platewise-photos-")
    write_png(os.path.join(folder, "two.png"), 40, 30, [(2, 3, 10, 5, (200, 0, 0)), (20, 10, 6, 6, (0, 200, 0))])
    write_png(os.path.join(folder, "plain.PNG"), 8, 8, [])
    with open(os.path.join(folder, "corrupt.jpg"), "wb") as handle:
        handle.write(b"not an image")  # made-up corrupt photo for the test
    with open(os.path.join(folder, "notes.txt"), "w") as handle:
        handle.write("x")
    os.makedirs(os.path.join(folder, "sub"))
    write_png(os.path.join(folder, "sub", "deep.png"), 4, 4, [])
    return folder


def test_list_folder_lists_photos_only(spark, photo_dir):
    names = {os.path.basename(r["path"]) for r in list_folder(spark, photo_dir).collect()}
    assert names == {"two.png", "plain.PNG", "corrupt.jpg"}
    assert list_folder(spark, os.path.join(photo_dir, "missing")).count() == 0


def test_segment_photos_isolates_failures(spark, photo_dir):
    paths = [os.path.join(photo_dir, n) for n in ("two.png", "plain.PNG", "corrupt.jpg", "gone.png", "two.png")]
    photos = spark.createDataFrame([(p,) for p in paths], "image_path string")
    out = segment_photos(photos, colour_segmenter, "best_1", batch_size=2, num_partitions=2).cache()
    rows = {os.path.basename(r["image_path"]): r for r in out.collect()}
    assert len(rows) == 4 and out.count() == 4
    assert rows["two.png"]["status"] == "ok" and (rows["two.png"]["width"], rows["two.png"]["height"]) == (40, 30)
    assert rows["plain.PNG"]["status"] == "empty"
    assert rows["corrupt.jpg"]["status"] == "error" and rows["corrupt.jpg"]["error"] == "cannot identify image file"
    assert rows["gone.png"]["status"] == "error" and rows["gone.png"]["error"].startswith("file not found: ")
    dets = detection_rows(out).select("det_idx", "class_id", polygon_area("polygon").alias("a")).collect()
    assert sorted((r["det_idx"], r["class_id"], r["a"]) for r in dets) == [(0, 1, 50.0), (1, 2, 36.0)]
    runs = run_rows(out).collect()
    assert {r["status"] for r in runs} == {"ok", "empty", "error"}


def test_model_that_cannot_load_fails_the_job(spark, photo_dir):
    photos = spark.createDataFrame([(os.path.join(photo_dir, "two.png"),)], "image_path string")
    with pytest.raises(Exception):
        segment_photos(photos, broken_factory).collect()


def test_items_from_model_output(spark, photo_dir):
    import datetime as dt

    from platewise.plans import batch
    from tests.builders import write_tables

    two = os.path.join(photo_dir, "two.png")
    folder = write_tables(
        spark,
        meal_log=[("M1", "U", dt.datetime(2026, 3, 1), two, 26.0), ("M2", "U", dt.datetime(2026, 3, 1), two, None),
                  ("M3", "U", dt.datetime(2026, 3, 1), os.path.join(photo_dir, "gone.png"), 26.0)],
        class_names=[("best_1", 1, "lentil"), ("best_1", 2, "egg")],
    )
    rows = batch.estimate_nutrition_with_model(spark, folder, colour_segmenter).collect()
    assert sorted((r["image_id"], r["food_item"]) for r in rows) == [
        ("M1", "egg"), ("M1", "lentil"), ("M2", "egg"), ("M2", "lentil")]
    lentil = [r for r in rows if r["food_item"] == "lentil"][0]
    # 50 px² at a 26 cm plate: 50 * 0.052² * 2 * 0.85 g.
    assert lentil["estimated_weight_g"] == round(50 * 0.052 * 0.052 * 2 * 0.85, 1)


def test_analyze_a_real_folder_with_the_model(spark, photo_dir):
    from platewise.plans import photos
    from tests.builders import write_tables

    folder = write_tables(spark, class_names=[("best_1", 1, "lentil"), ("best_1", 2, "egg")])
    rows = photos.analyze_folder_with_model(spark, folder, photo_dir, colour_segmenter, plate=0.0).collect()
    assert sorted((os.path.basename(r["source_path"]), r["food_item"], r["det_idx"]) for r in rows) == [
        ("two.png", "egg", 1), ("two.png", "lentil", 0)]
    assert {r["image_path"] for r in rows} == {"data/annotated/annotated_two.png"}


def test_pending_photos_are_inferred_once(spark, photo_dir):
    import datetime as dt

    from platewise.plans import photos
    from tests.builders import write_tables

    two = os.path.join(photo_dir, "two.png")
    plain = os.path.join(photo_dir, "plain.PNG")
    folder = write_tables(
        spark,
        meal_log=[("M1", "U", dt.datetime(2026, 3, 1), two, 26.0), ("M2", "U", dt.datetime(2026, 3, 1), two, 26.0),
                  ("M3", "U", dt.datetime(2026, 3, 1), plain, 26.0)],
        photo_runs=[(plain, "best_1", "empty", None, dt.datetime(2026, 3, 1), 8, 8)],
        class_names=[("best_1", 1, "lentil")],
    )
    out = os.path.join(tempfile.mkdtemp(prefix="platewise-infer-"), "store")
    first = photos.infer_pending_photos(spark, folder, colour_segmenter, out).collect()
    assert [(os.path.basename(r["image_path"]), r["status"]) for r in first] == [("two.png", "ok")]
    stored = spark.read.parquet(f"{out}/photo_runs").unionByName(
        spark.read.parquet(os.path.join(folder, "photo_runs.parquet")))
    again = photos.infer_pending_photos(spark, folder, colour_segmenter, out, runs=stored).collect()
    assert again == []
    assert spark.read.parquet(f"{out}/detections").count() == 2
