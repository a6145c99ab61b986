"""Outline geometry and the area/volume conversions of a detected portion.

A detection's outline is an array of ``struct<x: float, y: float>`` pixel
coordinates, a ring that is not closed.  Coordinates are first snapped to
whole pixels by truncating toward zero, and the area is the shoelace sum over
the snapped ring.  All arithmetic is 64-bit integer until the final halving,
so the areas are exact multiples of 0.5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Pixels the plate is assumed to span across the photo.
PLATE_PIXELS = 500.0
#: Assumed height of every portion, in centimetres.
PORTION_HEIGHT_CM = 2.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def snap_polygon(polygon) -> Column:
    """Truncate every vertex toward zero to whole pixels (bigint x and y)."""
    return F.transform(_col(polygon), lambda v: F.struct(
        v["x"].cast("bigint").alias("x"), v["y"].cast("bigint").alias("y")))


def polygon_area(polygon: str = "polygon") -> Column:
    """Shoelace area, in px², of the outline (a column name) after snapping to whole pixels.

    The ring closes itself and the direction is ignored; fewer than three
    vertices or a null outline give 0.0.  Works on the raw float outline (the
    truncation is done inline) or on an already snapped one.
    """
    p = "`" + polygon.replace("`", "``") + "`"
    nxt = f"{p}[(i + 1) % size({p})]"
    term = (f"CAST({p}[i].x AS BIGINT) * CAST({nxt}.y AS BIGINT)"
            f" - CAST({nxt}.x AS BIGINT) * CAST({p}[i].y AS BIGINT)")
    return F.expr(f"CASE WHEN {p} IS NULL OR size({p}) < 3 THEN 0D ELSE "
                  f"abs(aggregate(sequence(0, size({p}) - 1), 0L, (acc, i) -> acc + ({term}))) / 2D END")


def calibrate_area(area_px, plate_cm, plate_px: float = PLATE_PIXELS) -> Column:
    """Square centimetres from px²: ``area_px * (u * u)``, ``u = plate_cm / plate_px``."""
    u = _col(plate_cm) / F.lit(float(plate_px))
    return _col(area_px) * (u * u)


def estimate_volume(area_cm2, height_cm: float = PORTION_HEIGHT_CM) -> Column:
    """Portion volume in cm³: area times a fixed height."""
    return _col(area_cm2) * F.lit(float(height_cm))


def bounding_box(polygon) -> dict[str, Column]:
    """Least and greatest x and y over the stored vertices (null if none)."""
    p = _col(polygon)
    empty = p.isNull() | (F.size(p) == F.lit(0))
    xs = F.transform(p, lambda v: v["x"])
    ys = F.transform(p, lambda v: v["y"])

    def pick(expr):
        return F.when(empty, F.lit(None).cast("float")).otherwise(expr)

    return {
        "box_x_min": pick(F.array_min(xs)),
        "box_y_min": pick(F.array_min(ys)),
        "box_x_max": pick(F.array_max(xs)),
        "box_y_max": pick(F.array_max(ys)),
    }
