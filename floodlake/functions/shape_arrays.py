"""Polygon shapes between Arrow columns and numpy arrays, without a Python object per number.

A column holds each shape as parts, rings and positions ``[x, y]``.  In Python a shape is a
list of parts, a part a list of rings and a ring an array with a row per position.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa


def _grouped(items: Sequence, offsets: np.ndarray) -> list:
    ends = offsets.tolist()
    return [items[a:b] for a, b in zip(ends, ends[1:], strict=False)]


def shape_parts(column: pa.ListArray) -> list[list[list[np.ndarray]]]:
    """The parts of each shape; a null shape has none.  Of longer positions the first two numbers count."""
    offsets = []
    for _ in range(4):
        offsets.append(column.offsets.to_numpy())
        column = column.values
    shapes, parts, rings, positions = offsets
    if (np.diff(positions) < 2).any():
        raise ValueError("a position needs two numbers")
    start = positions[:-1]
    numbers = column.to_numpy(zero_copy_only=False)
    points = np.column_stack((numbers[start], numbers[start + 1]))
    return _grouped(_grouped(_grouped(points, rings), parts), shapes)


def _nested(sizes: list[int], values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), values)


def shape_column(shapes: Sequence[list[list[np.ndarray]]]) -> pa.ListArray:
    """The column of shapes given as lists of parts."""
    parts = list(chain.from_iterable(shapes))
    rings = list(chain.from_iterable(parts))
    points = np.concatenate(rings) if rings else np.zeros((0, 2))
    positions = pa.ListArray.from_arrays(pa.array(np.arange(0, points.size + 1, 2), pa.int32()), pa.array(points.ravel(), pa.float64()))
    by_ring = _nested([len(r) for r in rings], positions)
    return _nested([len(s) for s in shapes], _nested([len(p) for p in parts], by_ring))
