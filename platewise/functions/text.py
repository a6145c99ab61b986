"""Text helpers: annotated-image paths, ingredient lists, timestamps, photo types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Folder the annotated copies of photos are named into.
ANNOTATED_DIR = "data/annotated"
#: File types the upload form and folder scans accept.
PHOTO_EXTENSIONS = (".png", ".jpg", ".jpeg")
#: Storage text of a timestamp, and the text used inside upload ids.


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path) -> Column:
    """Text after the last '/', or the whole path when it has none."""
    return F.substring_index(_col(path), "/", -1)


def annotated_path(path, annotated_dir: str = ANNOTATED_DIR) -> Column:
    """``<annotated_dir>/annotated_<file name>``; equal file names share it."""
    return F.concat(F.lit(annotated_dir.rstrip("/") + "/annotated_"), file_name(path))


def is_photo_name(name) -> Column:
    """True when the name ends in .png, .jpg or .jpeg, ignoring case."""
    low = F.lower(_col(name))
    cond = None
    for ext in PHOTO_EXTENSIONS:
        c = low.endswith(ext)
        cond = c if cond is None else (cond | c)
    return F.coalesce(cond, F.lit(False))


def join_ingredients(ingredients) -> Column:
    """The list joined with ', '; a null or empty list gives ''."""
    return F.coalesce(F.array_join(_col(ingredients), ", "), F.lit(""))


def storage_text(ts) -> Column:
    """Timestamp as ``yyyy-MM-dd HH:mm:ss`` (null stays null)."""
    return F.substring(_col(ts).cast("string"), 1, 19)


def id_text(ts) -> Column:
    """Timestamp as ``yyyyMMdd_HHmmss`` (null stays null)."""
    return F.translate(storage_text(ts), " -:", "_")


def one_decimal_text(c, grouping: bool = True) -> Column:
    """A one-decimal double as display text, e.g. '8,542,951.2' or '-0.5'.

    The value must already be rounded to one decimal; digits are then copied,
    never re-rounded.
    """
    x = _col(c)
    if grouping:
        return F.format_number(x, 1)
    return F.when(x.isNotNull(), F.format_string("%.1f", x))
