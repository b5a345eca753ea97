"""Polygons as well-known binary, the geometry encoding of GeoParquet files."""

from __future__ import annotations

import struct
from collections.abc import Sequence

import numpy as np

POLYGON, MULTIPOLYGON = 3, 6
Z, M, SRID = 0x80000000, 0x40000000, 0x20000000  # flags of the extended form


def encode(kind: str, parts: Sequence) -> bytes:
    """Little-endian binary of a Polygon with one part, or of a MultiPolygon."""
    polygons = []
    for part in parts:
        rings = [struct.pack("<I", len(ring)) + np.array([p[:2] for p in ring], "<f8").tobytes() for ring in part]
        polygons.append(struct.pack("<BII", 1, POLYGON, len(part)) + b"".join(rings))
    if kind == "Polygon" and len(polygons) == 1:
        return polygons[0]
    return struct.pack("<BII", 1, MULTIPOLYGON, len(polygons)) + b"".join(polygons)


def decode(data: bytes) -> tuple[str, list] | None:
    """``(type, parts)`` of a Polygon or MultiPolygon, None for other geometries.

    Both byte orders, and further coordinates in either of their two notations, are read;
    only x and y are kept.
    """
    at = 0

    def head() -> tuple[str, int, int, int]:
        nonlocal at
        order = "<" if data[at] else ">"
        kind, = struct.unpack_from(order + "I", data, at + 1)
        at += 5 + 4 * bool(kind & SRID)
        flags, plain = kind & (Z | M), kind & 0x0FFFFFFF
        width = 2 + (plain // 1000 in (1, 3) or bool(flags & Z)) + (plain // 1000 in (2, 3) or bool(flags & M))
        count, = struct.unpack_from(order + "I", data, at)
        at += 4
        return order, plain % 1000, width, count

    def polygon(order: str, width: int, count: int) -> list:
        nonlocal at
        rings = []
        for _ in range(count):
            size, = struct.unpack_from(order + "I", data, at)
            points = np.frombuffer(data, order + "f8", size * width, at + 4)
            at += 4 + 8 * size * width
            rings.append(points.reshape(size, width)[:, :2].tolist())
        return rings

    order, kind, width, count = head()
    if kind == POLYGON:
        return "Polygon", [polygon(order, width, count)]
    if kind != MULTIPOLYGON:
        return None
    parts = []
    for _ in range(count):
        order, _, width, rings = head()
        parts.append(polygon(order, width, rings))
    return "MultiPolygon", parts
