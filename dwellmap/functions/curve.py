"""A Z-order curve over bounding boxes that clusters features by size and location.

A box's curve key is its size class followed by the interleaved bits of its south-west corner
(Morton, "A Computer Oriented Geodetic Data Base", 1966). Without size classes, a single large
feature stored among small ones would expand their file's bounds to its own extent.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product

from dwellmap.functions.geometry import BoundingBox

# Maximum side length of each size class, in metres.
_SIZE_CLASS_METRES = (256, 4096, 65_536, 1_048_576, math.inf)
# Enough bits to cover the projected world at 1 m resolution; out-of-range coordinates are clamped.
_BITS_PER_AXIS = 26
_AXIS_OFFSET = 1 << _BITS_PER_AXIS - 1


def encode_curve_key(box: BoundingBox) -> str:
    """Return SQL for a box's Z-order key, which is null if ``min_x`` or ``min_y`` is null."""
    longer_side = box.longer_side()
    size_class = " + ".join(
        f"bigint({longer_side} > {metres})" for metres in _SIZE_CLASS_METRES[:-1]
    )

    def spread_bits(coordinate: str) -> str:
        # Parsing binary digits as base 4 inserts a zero between adjacent bits.
        quantized = f"floor(least(greatest({coordinate}, {-_AXIS_OFFSET}), {_AXIS_OFFSET - 1})) + {_AXIS_OFFSET}"
        return f"bigint(conv(bin({quantized}), 4, 10))"

    key = f"shiftleft({size_class}, {2 * _BITS_PER_AXIS}) + 2 * {spread_bits(box.min_y)} + {spread_bits(box.min_x)}"
    return f"IF({box.min_x} IS NULL OR {box.min_y} IS NULL, NULL, {key})"


def get_covering_ranges(
    west: float, south: float, east: float, north: float
) -> Iterator[tuple[int, int]]:
    """Yield inclusive key ranges that cover every box intersecting the given bounds.

    Within each size class, the south-west corner of such a box lies in a rectangle that is covered
    by at most four Z-order cells.
    """
    for size_class, max_side in enumerate(_SIZE_CLASS_METRES):
        xs, ys = (_quantize_coordinate(west - max_side), _quantize_coordinate(east)), (
            _quantize_coordinate(south - max_side),
            _quantize_coordinate(north),
        )
        cell_bits = max(xs[1] - xs[0], ys[1] - ys[0]).bit_length()
        for x, y in product({x >> cell_bits for x in xs}, {y >> cell_bits for y in ys}):
            start_key = (
                size_class * 4**_BITS_PER_AXIS
                + (2 * int(f"{y:b}", 4) + int(f"{x:b}", 4)) * 4**cell_bits
            )
            yield start_key, start_key + 4**cell_bits - 1


def _quantize_coordinate(value: float) -> int:
    return math.floor(min(max(value, -_AXIS_OFFSET), _AXIS_OFFSET - 1)) + _AXIS_OFFSET
