"""Tile cover against a per-tile brute force, and vector tiles that decode."""

import gzip
import json
import math
import os

import numpy as np

from floodlake.functions import tiles as TL


def ring(lon, lat, r, n=40, seed=0):
    rng = np.random.default_rng(seed)
    t = (np.arange(n) + rng.uniform(0, 0.9, n)) * 2 * math.pi / n
    rr = r * (0.5 + 0.5 * rng.uniform(size=n))
    pts = np.column_stack((lon + rr * np.cos(t), lat + rr * np.sin(t)))
    return np.vstack((pts, pts[:1])).tolist()


def brute_cover(parts, z):
    """Tiles whose interior meets the polygon, by testing every tile of the box on a fine grid."""
    edges = TL._edges(parts)
    lons = np.concatenate((edges[:, 0], edges[:, 2]))
    lats = np.concatenate((edges[:, 1], edges[:, 3]))
    out = set()
    for x in range(int(TL.lon_to_x(lons.min(), z)), int(TL.lon_to_x(lons.max(), z)) + 1):
        for y in range(int(TL.lat_to_y(lats.max(), z)), int(TL.lat_to_y(lats.min(), z)) + 1):
            w, e = TL.tile_lon(x, z), TL.tile_lon(x + 1, z)
            n, s = TL.tile_lat(y, z), TL.tile_lat(y + 1, z)
            gx, gy = np.meshgrid(np.linspace(w, e, 42)[1:-1], np.linspace(s, n, 42)[1:-1])
            if TL._centres_inside(edges, gx.ravel(), gy.ravel()).any():
                out.add((z, x, y))
    return out


def test_cover_matches_brute_force_away_from_borders():
    parts = [[ring(-95.3, 29.7, 0.08, seed=1), ring(-95.3, 29.7, 0.02, n=12, seed=2)[::-1]], [ring(-94.9, 29.9, 0.03, seed=3)]]
    got = set(TL.cover(parts, 3, 12))
    for z in range(3, 13):
        want = brute_cover(parts, z)
        at_z = {t for t in got if t[0] == z}
        # Sampling can miss slivers thinner than the sample step; covers must hold every sampled hit.
        assert want <= at_z
        assert len(at_z - want) <= max(2, len(at_z) // 10)


def test_thin_strips_past_coarse_borders_are_found():
    """Boxes that reach a fifth of a zoom-14 tile past a border of zoom 3 to 12."""
    for border in range(3, 13):
        x14 = (5 * 2 ** (border - 3) // 2 + 1) * 2 ** (14 - border)  # a tile border of that zoom
        width = 360 / 2**14
        west, east = x14 * width - 180 - 2.5 * width, x14 * width - 180 + 0.2 * width
        ring = np.array([[west, 10.0], [east, 10.0], [east, 10.01], [west, 10.01], [west, 10.0]])
        got = {x for z, x, _ in TL.cover([[ring]], 3, 14) if z == 14}
        assert got == {x14 - 3, x14 - 2, x14 - 1, x14}, border


def test_many_shapes_give_the_tiles_of_each():
    square = [[[[-95.0, 30.0], [-94.9, 30.0], [-94.9, 30.1], [-95.0, 30.1], [-95.0, 30.0]]]]
    speck = [[[[-80.0, 40.0], [-79.9999, 40.0], [-80.0, 40.0001], [-80.0, 40.0]]]]
    shapes = [square, [], speck, square + speck]
    found = [set() for _ in shapes]
    for z, shape, x, y in TL.cover_shapes(shapes, 3, 12):
        rings = TL.projected_rings(shapes, z)
        pieces = TL.encoded_tiles(rings, shape, x, y)
        assert pieces == [TL.encoded_tiles([rings[s]], *(np.array([v]) for v in (0, a, b)))[0] for s, a, b in zip(shape, x, y, strict=True)]
        for s, a, b in zip(shape.tolist(), x.tolist(), y.tolist(), strict=True):
            found[s].add((z, a, b))
    assert found == [set(TL.cover(parts, 3, 12)) for parts in shapes]


def test_shared_values_are_decoded_once(monkeypatch):
    layer, decoded = TL.Layer("extents"), []
    for fid in range(3):
        layer.add(fid, b"", TL.encoded_properties({"tier": "Tier_1", "site": "Delta"}))
    monkeypatch.setattr(TL, "_decoded_value", lambda value: decoded.append(value) or value[2:].decode())
    (read,) = TL.decode_tile(layer.encoded())
    assert [f["properties"] for f in read["features"]] == [{"tier": "Tier_1", "site": "Delta"}] * 3
    assert len(decoded) == 2
