"""What is wrong with a GeoJSON polygon, if anything."""

from __future__ import annotations

import json
from fractions import Fraction

import numpy as np

from floodlake.functions.edge_index import near_pairs

ROUNDING = 8 * np.finfo(float).eps


def sides(a: np.ndarray, b: np.ndarray, p: np.ndarray) -> np.ndarray:
    """1, 0 or -1: on which side of the line from ``a`` to ``b`` each ``p`` lies, without rounding errors."""
    left = (b[:, 0] - a[:, 0]) * (p[:, 1] - a[:, 1])
    right = (b[:, 1] - a[:, 1]) * (p[:, 0] - a[:, 0])
    result = np.sign(left - right)
    for i in np.flatnonzero(np.abs(left - right) <= ROUNDING * (np.abs(left) + np.abs(right))):
        (ax, ay), (bx, by), (px, py) = ([Fraction(float(v)) for v in point[i]] for point in (a, b, p))
        exact = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
        result[i] = (exact > 0) - (exact < 0)
    return result


def edges_cross(rings: list[np.ndarray]) -> bool:
    """Whether any two edges cross, each with its ends strictly on both sides of the other."""
    edges = np.concatenate([np.hstack([r[:-1], r[1:]]) for r in rings])
    start, end = edges[:, :2], edges[:, 2:]
    for i, j in near_pairs(edges):
        # Edges with a common end only touch there.
        apart = np.ones(len(i), bool)
        for p in (start[i], end[i]):
            for q in (start[j], end[j]):
                apart &= (p != q).any(1)
        i, j = i[apart], j[apart]
        split = sides(start[i], end[i], start[j]) * sides(start[i], end[i], end[j]) < 0
        i, j = i[split], j[split]
        if (sides(start[j], end[j], start[i]) * sides(start[j], end[j], end[i]) < 0).any():
            return True
    return False


def any_outside(points: np.ndarray, ring: np.ndarray) -> bool:
    """Whether a point lies strictly outside a ring; on its border is not outside."""
    a, b = ring[:-1], ring[1:]
    low, high = np.minimum(a, b), np.maximum(a, b)
    for x, y in np.unique(points, axis=0):
        passed = (a[:, 1] > y) != (b[:, 1] > y)
        upward = b[passed, 1] > a[passed, 1]
        p = np.broadcast_to([x, y], (int(passed.sum()), 2))
        side = sides(a[passed], b[passed], p)
        if np.count_nonzero(side * np.where(upward, 1, -1) > 0) % 2:
            continue
        near = (low[:, 0] <= x) & (x <= high[:, 0]) & (low[:, 1] <= y) & (y <= high[:, 1])
        if not (sides(a[near], b[near], np.broadcast_to([x, y], (int(near.sum()), 2))) == 0).any():
            return True
    return False


def is_number(value: object) -> bool:
    return isinstance(value, (int, float)) and not isinstance(value, bool)


def polygon_rings(shape: object) -> list[list[list]] | None:
    """Parts, rings and positions of a Polygon or MultiPolygon; None if it is not built as one."""
    if not isinstance(shape, dict) or shape.get("type") not in ("Polygon", "MultiPolygon"):
        return None
    parts = shape.get("coordinates")
    parts = [parts] if shape["type"] == "Polygon" else parts
    lists = lambda value: isinstance(value, list) and all(isinstance(v, list) for v in value)
    if not lists(parts) or not all(lists(part) for part in parts) or not all(lists(ring) for part in parts for ring in part):
        return None
    positions = (p for part in parts for ring in part for p in ring)
    return parts if all(len(p) >= 2 and is_number(p[0]) and is_number(p[1]) for p in positions) else None


def shape_problem(text: str | None) -> str | None:
    """The first problem of a shape given as JSON text, or None if it has none."""
    shape = None if text is None else json.loads(text)
    if shape is None:
        return "missing"
    parts = polygon_rings(shape)
    if parts is None:
        return "malformed"
    rings = [ring for part in parts for ring in part]
    if not any(rings):
        return "empty"
    if any(len(ring) < 4 for ring in rings):
        return "short_ring"
    arrays = [[np.array([p[:2] for p in ring], float) for ring in part] for part in parts]
    flat = [ring for part in arrays for ring in part]
    if any((ring[0] != ring[-1]).any() for ring in flat):
        return "open_ring"
    if edges_cross(flat):
        return "crossing"
    if any(any_outside(hole, shell) for shell, *holes in filter(None, arrays) for hole in holes):
        return "hole_outside"
    return None
