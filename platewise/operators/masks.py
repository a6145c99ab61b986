"""A segmentation model for pictures that mark each food with a grey value of its own.

Such mask pictures come from annotation tools and from networks that answer with
a class per pixel.  White is the empty plate.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable

import numpy as np

from platewise.operators.inference import Photo, Region, Segmentation

EMPTY = 255
#: Side of a mask pixel in pixels of the photo it was made from.
PIXEL = 20
SIGNATURE = b"\x89PNG\r\n\x1a\n"


def read_grey_png(data: bytes) -> np.ndarray:
    """Pixels of an 8-bit greyscale PNG (not interlaced, rows unfiltered) by row and column.

    Anything else, a picture cut short included, is a ValueError that says what is wrong.
    """
    if not data.startswith(SIGNATURE):
        raise ValueError("cannot identify image file")
    at, packed, header, kind = len(SIGNATURE), b"", None, b""
    while kind != b"IEND":
        if len(data) < at + 12:
            raise ValueError("image file is truncated")
        size, kind = struct.unpack(">I4s", data[at:at + 8])
        body, check = data[at + 8:at + 8 + size], data[at + 8 + size:at + 12 + size]
        if len(check) < 4:
            raise ValueError("image file is truncated")
        if struct.unpack(">I", check)[0] != zlib.crc32(kind + body):
            raise ValueError("image file is damaged")
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"IDAT":
            packed += body
        at += 12 + size
    if header is None or header[2:] != (8, 0, 0, 0, 0):
        raise ValueError("not an 8-bit greyscale picture")
    width, height = header[:2]
    try:
        rows = np.frombuffer(zlib.decompress(packed), np.uint8)
    except zlib.error as err:
        raise ValueError("image file is damaged") from err
    if len(rows) != height * (width + 1):
        raise ValueError("image file is truncated")
    rows = rows.reshape(height, width + 1)
    if rows[:, 0].any():
        raise ValueError("picture rows are filtered")
    return rows[:, 1:]


def regions(pixels: np.ndarray, pixel: int = PIXEL) -> list[Region]:
    """One region for each grey value below white, by rising value, which is the class id.

    The outline is the smallest upright rectangle around the value's pixels; the confidence is their share of it.
    """
    found = []
    for value in np.unique(pixels[pixels != EMPTY]).tolist():
        rows, columns = np.nonzero(pixels == value)
        top, bottom, left, right = rows.min(), rows.max() + 1, columns.min(), columns.max() + 1
        x0, x1, y0, y1 = (float(v * pixel) for v in (left, right, top, bottom))
        share = len(rows) / int((bottom - top) * (right - left))
        found.append(Region(value, share, [(x0, y0), (x1, y0), (x1, y1), (x0, y1)]))
    return found


def mask_model(model_name: str) -> Callable[[list[Photo]], list[Segmentation]]:
    """Model factory for ``segment_photos``; the answer is the same for every model name."""
    def run(photos: list[Photo]) -> list[Segmentation]:
        answers = []
        for photo in photos:
            pixels = read_grey_png(photo.read())
            height, width = pixels.shape
            answers.append(Segmentation(regions(pixels), width * PIXEL, height * PIXEL, ordered=True))
        return answers

    return run
