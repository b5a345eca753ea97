"""Broken flood shapes, and the edge index behind the crossing tests."""

import json
import math
import random
import time

import numpy as np
import pytest

from conftest import listing
from floodlake.functions.shape_problems import edges_cross, shape_problem
from floodlake.operators.extents import shape_problems
from floodlake.sources.metadata import object_documents

BOX = [[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]]
BOW = [[0, 0], [4, 4], [4, 0], [0, 4], [0, 0]]


def box(x, y, side):
    return [[x, y], [x + side, y], [x + side, y + side], [x, y + side], [x, y]]


def polygon(*rings):
    return {"type": "Polygon", "coordinates": list(rings)}


CASES = [
    (None, "missing"), ("text", "malformed"), ({"type": "Point", "coordinates": [1, 2]}, "malformed"),
    ({"type": "Polygon"}, "malformed"), (polygon([["1", 2]] * 4), "malformed"), (polygon([[True, 2]] * 4), "malformed"),
    ({"type": "Polygon", "coordinates": [[1, 2]]}, "malformed"), (polygon(), "empty"), (polygon([]), "empty"),
    ({"type": "MultiPolygon", "coordinates": [[], [[]]]}, "empty"), (polygon(BOX[:3]), "short_ring"), (polygon(BOX, []), "short_ring"),
    (polygon(BOX[:4]), "open_ring"), (polygon(BOW), "crossing"), (polygon(BOX, box(3, 1, 2)), "crossing"),
    ({"type": "MultiPolygon", "coordinates": [[BOX], [box(2, 2, 4)]]}, "crossing"), (polygon(BOX, box(5, 5, 1)), "hole_outside"),
    (polygon(BOX), None), (polygon(BOX, box(1, 1, 2)), None), (polygon(BOX, box(0, 1, 2)), None),
    ({"type": "MultiPolygon", "coordinates": [[BOX], [box(4, 0, 4)], [box(1, 1, 1)]]}, None),
]


@pytest.mark.parametrize("shape, problem", CASES)
def test_first_problem(shape, problem):
    assert shape_problem(json.dumps(shape)) == problem


def test_a_corner_on_an_edge_is_no_crossing():
    """In floating-point arithmetic some of these corners would seem to lie beyond the edge."""
    for k in range(1, 60):
        edge = np.array([[0.0, 0.0], [0.1 * 4 * k, 0.7 * 4 * k]])
        corner = edge[1] / 4  # exact, since 4 is a power of two
        assert not edges_cross([edge, np.array([corner, corner + [-1.0, 0.3]])])
        assert edges_cross([edge, np.array([corner + [1e-9, 0.0], corner + [-1.0, 0.3]])])


def test_a_shape_with_many_corners():
    n, rng = 200_000, random.Random(1)
    ring = [[(2 + rng.random() / 1e5) * math.cos(2 * math.pi * i / n), (2 + rng.random() / 1e5) * math.sin(2 * math.pi * i / n)] for i in range(n)]
    began = time.time()
    assert not edges_cross([np.array([*ring, ring[0]])])
    ring[1000], ring[150_000] = ring[150_000], ring[1000]
    assert edges_cross([np.array([*ring, ring[0]])])
    assert time.time() - began < 60


def test_report_over_documents(spark):
    """Documents made up for the test, one per case."""
    docs = [(f"T/S/{i:02d}_metadata.json", json.dumps({"FIM_Geometry": shape})) for i, (shape, _) in enumerate(CASES)]
    docs += [("T/S/none_metadata.json", "{}"), ("T/S/bad_metadata.json", "{")]
    want = {f"T/S/{i:02d}_metadata.json": problem for i, (_, problem) in enumerate(CASES) if problem} | {"T/S/none_metadata.json": "missing"}
    assert {r.s3_key: r.problem for r in shape_problems(object_documents(listing(spark, docs))).collect()} == want
