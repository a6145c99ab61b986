"""Weight and nutrient arithmetic for one detected portion.

The order of operations is fixed so that every engine gets the same doubles:
``weight = ((area_px * (u * u)) * height) * density`` and each nutrient is
``(weight / 100) * per_100g`` from the unrounded weight.  The density score is
copied, not scaled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from platewise.functions.geometry import PLATE_PIXELS, PORTION_HEIGHT_CM, calibrate_area, estimate_volume
from platewise.schemas import NUTRIENT_SOURCES

#: Plate diameter assumed when the log gives none.
DEFAULT_PLATE_CM = 26.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def default_plate(plate_cm, default: float = DEFAULT_PLATE_CM) -> Column:
    """Effective plate diameter: null, 0.0, -0.0 or NaN become ``default``.

    Other values, out-of-range and negative ones included, pass unchanged.
    """
    p = _col(plate_cm)
    return (F.when(p.isNull() | F.isnan(p) | (p == F.lit(0.0)), F.lit(float(default)))
            .otherwise(p))


def estimate_weight(volume_cm3, density) -> Column:
    """Portion weight in grams, unrounded."""
    return _col(volume_cm3) * _col(density)


def portion_weight(area_px, plate_cm, density, plate_px: float = PLATE_PIXELS,
                   height_cm: float = PORTION_HEIGHT_CM) -> Column:
    """Weight in grams straight from pixel area, plate diameter and density."""
    return estimate_weight(estimate_volume(calibrate_area(area_px, plate_cm, plate_px), height_cm), density)


def scale_nutrients(weight_g, values: dict[str, Column] | None = None) -> dict[str, Column]:
    """The seven scaled nutrients, unrounded, keyed by item column name.

    ``values`` maps each catalog field to its column (defaults to columns of
    the same name).  The density score is not included; it is copied.
    """
    ratio = _col(weight_g) / F.lit(100.0)
    values = values or {}
    return {out: ratio * values.get(src, F.col(src)) for out, src in NUTRIENT_SOURCES.items()}
