"""Web-Mercator tile math, polygon-to-tile cover tests and vector-tile encoding (numpy).

Tile (z, x, y) covers longitudes x/2^z·360−180 .. (x+1)/2^z·360−180 and the latitudes
whose Mercator index (1 − asinh(tan φ)/π)/2·2^z lies in [y, y+1); latitude is clamped
to ±85.05112878 and indexes to [0, 2^z − 1].

The cover test walks zooms top-down: a tile is tested only when its parent holds the
polygon, so a large polygon is never tested against every tile of its box at high
zoom.  A polygon holds a tile when the tile centre is inside it or one of its edges
enters the tile shrunk by 1/8192 of its width, which decides every pair except
those that only graze the tile border.

Vector tiles follow the Mapbox Vector Tile 2.1 layout (protobuf): one layer, extent
4096, polygons with clockwise exterior rings in tile coordinates.
"""

from __future__ import annotations

import math
import struct

import numpy as np

MAX_LAT = 85.05112878
EXTENT = 4096
BUFFER = 8


def lon_to_x(lon, z):
    n = 2 ** z
    return np.clip(np.floor((np.asarray(lon) + 180.0) / 360.0 * n), 0, n - 1).astype(np.int64)


def merc_y(lat):
    phi = np.radians(np.clip(np.asarray(lat, dtype=float), -MAX_LAT, MAX_LAT))
    return (1.0 - np.arcsinh(np.tan(phi)) / math.pi) / 2.0


def lat_to_y(lat, z):
    n = 2 ** z
    return np.clip(np.floor(merc_y(lat) * n), 0, n - 1).astype(np.int64)


def tile_lon(x, z):
    return np.asarray(x, dtype=float) / (2 ** z) * 360.0 - 180.0


def tile_lat(y, z):
    return np.degrees(np.arctan(np.sinh(math.pi * (1.0 - 2.0 * np.asarray(y, dtype=float) / (2 ** z)))))


def _edges(parts) -> np.ndarray:
    rows = []
    for part in parts:
        for ring in part:
            r = np.asarray(ring, dtype=float)[:, :2]
            if len(r) < 2:
                continue
            if r[0, 0] != r[-1, 0] or r[0, 1] != r[-1, 1]:
                r = np.vstack((r, r[:1]))
            rows.append(np.hstack((r[:-1], r[1:])))
    return np.vstack(rows) if rows else np.zeros((0, 4))


def _centres_inside(edges: np.ndarray, cx: np.ndarray, cy: np.ndarray) -> np.ndarray:
    """Even-odd test of many points against all rings (holes count as rings)."""
    x1, y1, x2, y2 = (edges[:, i][None, :] for i in range(4))
    px, py = cx[:, None], cy[:, None]
    cond = (y1 > py) != (y2 > py)
    with np.errstate(divide="ignore", invalid="ignore"):
        xi = (x2 - x1) * (py - y1) / (y2 - y1) + x1
    return (np.count_nonzero(cond & (px < xi), axis=1) % 2) == 1


def ragged(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The indexes ``first .. first + size - 1`` of each run, one run after the other."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - size), size)


# Pairs of a tile and an edge or vertex that are worked on at a time.
BLOCK = 1 << 19


def blocks(sizes: np.ndarray, most: int = BLOCK):
    """Slices of consecutive items whose sizes add up to ``most`` at the utmost, or of one larger item."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield slice(start, stop)
        start = stop


def edges_enter(edges: np.ndarray, w, s, e, n) -> np.ndarray:
    """Does each edge meet its box (Liang–Barsky)?"""
    x1, y1, x2, y2 = edges.T
    dx, dy = x2 - x1, y2 - y1
    with np.errstate(divide="ignore", invalid="ignore"):
        tx1, tx2 = (w - x1) / dx, (e - x1) / dx
        ty1, ty2 = (s - y1) / dy, (n - y1) / dy
    in_x = (x1 >= w) & (x1 <= e)
    in_y = (y1 >= s) & (y1 <= n)
    lo_x = np.where(dx == 0, np.where(in_x, 0.0, 2.0), np.minimum(tx1, tx2))
    hi_x = np.where(dx == 0, np.where(in_x, 1.0, -1.0), np.maximum(tx1, tx2))
    lo_y = np.where(dy == 0, np.where(in_y, 0.0, 2.0), np.minimum(ty1, ty2))
    hi_y = np.where(dy == 0, np.where(in_y, 1.0, -1.0), np.maximum(ty1, ty2))
    return np.maximum(np.maximum(lo_x, lo_y), 0.0) <= np.minimum(np.minimum(hi_x, hi_y), 1.0)


def odd_crossings(edges: np.ndarray, box: np.ndarray, px: np.ndarray, py: np.ndarray) -> np.ndarray:
    """Even-odd test of points, each against the edges whose ``box`` is its number."""
    y = py[box]
    near = np.flatnonzero((edges[:, 1] > y) != (edges[:, 3] > y))
    x1, y1, x2, y2 = edges[near].T
    crossed = px[box[near]] < (x2 - x1) * (y[near] - y1) / (y2 - y1) + x1
    return np.bincount(box[near[crossed]], minlength=len(px)) % 2 == 1


def _holds(edges, first, count, z: int, shape, xs, ys) -> tuple[np.ndarray, np.ndarray]:
    """Which tiles their polygon overlaps by more than a margin, and which it touches at all."""
    out, touched = np.zeros(len(xs), dtype=bool), np.zeros(len(xs), dtype=bool)
    for part in blocks(count[shape]):
        x, y, n_edges = xs[part], ys[part], count[shape[part]]
        mine = edges[ragged(first[shape[part]], n_edges)]
        tile = np.repeat(np.arange(len(x)), n_edges)
        w, e = tile_lon(x, z), tile_lon(x + 1, z)
        n, s = tile_lat(y, z), tile_lat(y + 1, z)
        mx, my = (e - w) / 8192.0, (n - s) / 8192.0
        held = odd_crossings(mine, tile, (w + e) / 2.0, tile_lat(y + 0.5, z))
        near = np.flatnonzero(
            (np.maximum(mine[:, 0], mine[:, 2]) >= w[tile]) & (np.minimum(mine[:, 0], mine[:, 2]) <= e[tile])
            & (np.maximum(mine[:, 1], mine[:, 3]) >= s[tile]) & (np.minimum(mine[:, 1], mine[:, 3]) <= n[tile])
        )
        mine, tile = mine[near], tile[near]
        held[tile[edges_enter(mine, (w + mx)[tile], (s + my)[tile], (e - mx)[tile], (n - my)[tile])]] = True
        out[part] = held
        met = held.copy()
        met[tile[edges_enter(mine, w[tile], s[tile], e[tile], n[tile])]] = True
        touched[part] = met
    return out, touched


def cover_shapes(shapes: list, min_zoom: int, max_zoom: int, start=None, seeds: bool = False):
    """Yield ``z, shape, x, y`` per zoom: the tiles whose interior each polygon overlaps, as arrays.

    ``shape`` is the polygon's place in ``shapes``.  ``start`` optionally gives the candidate
    tiles at ``min_zoom`` as such arrays (``shape, x, y``), instead of every tile of the
    polygons' boxes.  A tile whose edge a polygon barely crosses is left out itself, but its
    children are still tested, since the same strip is wide for them.  With ``seeds``, such
    tiles are yielded at ``max_zoom`` for a caller that goes on from there.
    """
    each = [_edges(parts) for parts in shapes]
    count = np.array([len(e) for e in each], dtype=np.int64)
    full = np.flatnonzero(count)
    if not len(full):
        return
    edges, first = np.vstack(each), np.cumsum(count) - count
    west, south, east, north = np.zeros((4, len(shapes)))
    west[full] = np.minimum.reduceat(np.minimum(edges[:, 0], edges[:, 2]), first[full])
    south[full] = np.minimum.reduceat(np.minimum(edges[:, 1], edges[:, 3]), first[full])
    east[full] = np.maximum.reduceat(np.maximum(edges[:, 0], edges[:, 2]), first[full])
    north[full] = np.maximum.reduceat(np.maximum(edges[:, 1], edges[:, 3]), first[full])
    z = min_zoom
    if start is not None:
        shape, x, y = (np.asarray(v, dtype=np.int64) for v in start)
        shape, x, y = (v[count[shape] > 0] for v in (shape, x, y))
    else:
        x0, y0 = lon_to_x(west[full], z), lat_to_y(north[full], z)
        tall = lat_to_y(south[full], z) + 1 - y0
        tiles = (lon_to_x(east[full], z) + 1 - x0) * tall
        shape, k = np.repeat(full, tiles), ragged(np.zeros(len(full), dtype=np.int64), tiles)
        x, y = np.repeat(x0, tiles) + k // np.repeat(tall, tiles), np.repeat(y0, tiles) + k % np.repeat(tall, tiles)
    while True:
        keep, touched = _holds(edges, first, count, z, shape, x, y)
        if seeds and z == max_zoom:
            keep = touched
        yield z, shape[keep], x[keep], y[keep]
        shape, x, y = shape[touched], x[touched], y[touched]
        if z == max_zoom or len(x) == 0:
            return
        z += 1
        # Children of touched tiles, limited to the polygon's box at the new zoom.
        shape, x, y = np.tile(shape, 4), np.concatenate((2 * x, 2 * x + 1, 2 * x, 2 * x + 1)), np.concatenate((2 * y, 2 * y, 2 * y + 1, 2 * y + 1))
        inside = (
            (x >= lon_to_x(west, z)[shape]) & (x <= lon_to_x(east, z)[shape])
            & (y >= lat_to_y(north, z)[shape]) & (y <= lat_to_y(south, z)[shape])
        )
        shape, x, y = shape[inside], x[inside], y[inside]


def cover(parts, min_zoom: int, max_zoom: int):
    """Yield ``(z, x, y)`` for every tile whose interior the polygon overlaps."""
    for z, _, x, y in cover_shapes([parts], min_zoom, max_zoom):
        for a, b in zip(x.tolist(), y.tolist(), strict=True):
            yield z, a, b


# ---------------------------------------------------------------- vector tiles

def _clip_side(pts: np.ndarray, axis: int, bound: float, keep_low: bool) -> np.ndarray:
    """One Sutherland–Hodgman pass against a half-plane, vectorised over the ring."""
    if len(pts) == 0:
        return pts
    cin = pts[:, axis] <= bound if keep_low else pts[:, axis] >= bound
    if cin.all():
        return pts
    if not cin.any():
        return pts[:0]
    cur = pts
    prev = np.concatenate((pts[-1:], pts[:-1]))
    pin = np.concatenate((cin[-1:], cin[:-1]))
    cross = cin != pin
    with np.errstate(divide="ignore", invalid="ignore"):
        t = (bound - prev[:, axis]) / (cur[:, axis] - prev[:, axis])
        inter = prev + t[:, None] * (cur - prev)
    # Slot 0 is the crossing point, slot 1 the current vertex; keep them in ring order.
    both = np.empty((2 * len(pts), 2))
    both[0::2] = inter
    both[1::2] = cur
    keep = np.empty(2 * len(pts), dtype=bool)
    keep[0::2] = cross
    keep[1::2] = cin
    return both[keep]


def projected_rings(shapes: list, z: int, tolerance: float = 1.0) -> list[list[tuple[np.ndarray, bool]]]:
    """Each shape's open rings in global tile-pixel coordinates at zoom ``z`` (extent 4096 per tile).

    A ring with more vertices than tile units of outline is simplified to
    ``tolerance`` units (Douglas–Peucker), so low zooms carry only the detail that one
    tile unit can show; larger rings are left as they are.  With each ring comes whether
    it is an exterior one.
    """
    from floodlake.functions.simplify import simplify_rings

    scale = (2 ** z) * EXTENT
    found = [(i, k == 0, np.asarray(ring, dtype=float)[:, :2]) for i, parts in enumerate(shapes) for part in parts for k, ring in enumerate(part) if len(ring)]
    out: list[list[tuple[np.ndarray, bool]]] = [[] for _ in shapes]
    if not found:
        return out
    lonlat = np.vstack([r for _, _, r in found])
    points = np.column_stack(((lonlat[:, 0] + 180.0) / 360.0 * scale, merc_y(lonlat[:, 1]) * scale))
    ends = np.cumsum([len(r) for _, _, r in found]).tolist()
    rings = []
    for (_, _, r), a, b in zip(found, [0, *ends], ends, strict=False):
        closed = b - a >= 2 and r[0, 0] == r[-1, 0] and r[0, 1] == r[-1, 1]
        rings.append(points[a : b - closed])
    # Only rings with more vertices than pixels of outline can lose anything visible.
    dense = [k for k, xy in enumerate(rings) if len(xy) > 8 and float(np.ptp(xy, axis=0).sum()) < tolerance * len(xy)]
    for k, keep in zip(dense, simplify_rings([np.vstack((rings[k], rings[k][:1])) for k in dense], tolerance), strict=True):
        rings[k] = rings[k][keep[:-1]]
    for (i, exterior, _), xy in zip(found, rings, strict=True):
        out[i].append((xy, exterior))
    return out


def clip_rings(pts: np.ndarray, size: np.ndarray, axis: int, bound: float | np.ndarray, keep_low: bool) -> tuple[np.ndarray, np.ndarray]:
    """``_clip_side`` for many open rings, which follow each other in ``pts``; also their new sizes.

    ``bound`` is one number or one for each ring.
    """
    bound = np.repeat(np.broadcast_to(bound, len(size)), size)
    inside = pts[:, axis] <= bound if keep_low else pts[:, axis] >= bound
    if inside.all():
        return pts, size
    some, ends = size > 0, np.cumsum(size)
    before = np.arange(len(pts)) - 1
    before[(ends - size)[some]] = ends[some] - 1
    cross = inside != inside[before]
    at = np.flatnonzero(cross)
    cur, prev = pts[at], pts[before[at]]
    t = (bound[at] - prev[:, axis]) / (cur[:, axis] - prev[:, axis])
    # Slot 0 is the crossing point, slot 1 the current vertex; keep them in ring order.
    both = np.empty((len(pts), 2, 2))
    both[at, 0] = prev + t[:, None] * (cur - prev)
    both[:, 1] = pts
    kept = np.column_stack((cross, inside))
    ring = np.repeat(np.arange(len(size)), size)
    return both[kept], np.bincount(ring, weights=kept.sum(1), minlength=len(size)).astype(np.int64)


def drop_vertices(pts: np.ndarray, size: np.ndarray, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rings without the vertices that are not in ``keep``."""
    ring = np.repeat(np.arange(len(size)), size)
    return pts[keep], np.bincount(ring[keep], minlength=len(size))


def _tile_rings(pts: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Open rings in tile coordinates clipped to the tile and its buffer, as whole numbers.

    Returns their vertices, sizes and doubled signed areas; what cannot be drawn has size 0.
    """
    for axis, bound, keep_low in ((0, -BUFFER, False), (0, EXTENT + BUFFER, True), (1, -BUFFER, False), (1, EXTENT + BUFFER, True)):
        pts, size = clip_rings(pts, size, axis, bound, keep_low)
    q = np.round(pts).astype(np.int64)
    q, size = drop_vertices(q, size, np.repeat(size >= 3, size))
    # Repeated vertices, and a last one that equals the first.
    new = np.ones(len(q), dtype=bool)
    new[1:] = np.any(q[1:] != q[:-1], axis=1)
    new[(np.cumsum(size) - size)[size > 0]] = True
    q, size = drop_vertices(q, size, new)
    several, ends = size >= 2, np.cumsum(size)
    first, last = (ends - size)[several], ends[several] - 1
    new = np.ones(len(q), dtype=bool)
    new[last[np.all(q[first] == q[last], axis=1)]] = False
    q, size = drop_vertices(q, size, new)
    # A ring needs three points and a non-zero area to be drawn.
    some, ends = size > 0, np.cumsum(size)
    after = np.arange(len(q)) + 1
    after[ends[some] - 1] = (ends - size)[some]
    area = np.zeros(len(size), dtype=np.int64)
    if some.any():
        area[some] = np.add.reduceat(q[:, 0] * q[after, 1] - q[after, 0] * q[:, 1], (ends - size)[some])
    drawn = (size >= 3) & (area != 0)
    q, size = drop_vertices(q, size, np.repeat(drawn, size))
    return q, size, area


def encoded_tiles(shapes: list[list[tuple[np.ndarray, bool]]], shape: np.ndarray, x: np.ndarray, y: np.ndarray) -> list[bytes]:
    """The packed MVT geometry of a shape in a tile, for each entry of ``shape``, ``x`` and ``y``.

    ``shapes`` are rings from ``projected_rings`` at the tiles' zoom.  A polygon that collapses
    entirely keeps a one-unit square at its first vertex, so every covering pair stays a
    drawable feature.
    """
    rings = [ring for one in shapes for ring in one]
    n_rings = np.array([len(one) for one in shapes], dtype=np.int64)
    first_ring = np.cumsum(n_rings) - n_rings
    size = np.array([len(xy) for xy, _ in rings], dtype=np.int64)
    first = np.cumsum(size) - size
    points = np.vstack([xy for xy, _ in rings])
    outer = np.array([exterior for _, exterior in rings])
    low, high = np.minimum.reduceat(points, first), np.maximum.reduceat(points, first)
    per_shape = np.array([sum(len(xy) for xy, _ in one) for one in shapes], dtype=np.int64)
    out: list[bytes] = []
    for part in blocks(per_shape[shape]):
        corner = np.column_stack((x[part], y[part])) * EXTENT
        mine = shape[part]
        ring, tile = ragged(first_ring[mine], n_rings[mine]), np.repeat(np.arange(len(mine)), n_rings[mine])
        near = np.all((high[ring] - corner[tile] >= -BUFFER) & (low[ring] - corner[tile] <= EXTENT + BUFFER), axis=1)
        ring, tile = ring[near], tile[near]
        local = points[ragged(first[ring], size[ring])] - np.repeat(corner[tile], size[ring], axis=0)
        q, n, area = _tile_rings(local, size[ring])
        drawn = n > 0
        tile, n, turned = tile[drawn], n[drawn], outer[ring[drawn]] != (area[drawn] > 0)
        # Collapsed polygons.
        lost = np.flatnonzero(np.bincount(tile, minlength=len(mine)) == 0)
        spot = np.clip(np.round(points[first[first_ring[mine[lost]]]] - corner[lost]), -BUFFER, EXTENT + BUFFER - 1).astype(np.int64)
        square = (spot[:, None] + np.array([[0, 0], [1, 0], [1, 1], [0, 1]])).reshape(-1, 2)
        q, n = np.concatenate((q, square)), np.concatenate((n, np.full(len(lost), 4)))
        tile, turned = np.concatenate((tile, lost)), np.concatenate((turned, np.zeros(len(lost), dtype=bool)))
        order = np.argsort(tile, kind="stable")
        start = (np.cumsum(n) - n)[order]
        out += _packed_rings(q, start, n[order], turned[order], tile[order], len(mine))
    return out


def _packed_rings(q: np.ndarray, start: np.ndarray, size: np.ndarray, turned: np.ndarray, tile: np.ndarray, tiles: int) -> list[bytes]:
    """MVT polygon commands of each tile's rings (``turned`` ones backwards), as packed varints."""
    place = ragged(np.zeros(len(size), dtype=np.int64), size)
    ring = np.repeat(np.arange(len(size)), size)
    pts = q[start[ring] + np.where(turned[ring], size[ring] - 1 - place, place)]
    # Each vertex is given relative to the one before it, the first of a tile to its corner.
    step = pts.copy()
    step[1:] -= pts[:-1]
    opens = np.flatnonzero(np.diff(tile[ring], prepend=-1))
    step[opens] = pts[opens]
    # A ring of n vertices: move to (1 + 2 numbers), line to (1 + 2 (n - 1)), close (1).
    length = 2 * size + 3
    begin = np.cumsum(length) - length
    values = np.empty(int(length.sum()), dtype=np.int64)
    values[begin], values[begin + 3], values[begin + length - 1] = 1 | (1 << 3), 2 | ((size - 1) << 3), 7 | (1 << 3)
    at = begin[ring] + 1 + 2 * place + (place > 0)
    values[at], values[at + 1] = ((step << 1) ^ (step >> 63)).T
    width = 1 + sum((values >= 1 << bits).astype(np.int64) for bits in (7, 14, 21, 28))
    offset = np.cumsum(width) - width
    data = np.empty(int(width.sum()), dtype=np.uint8)
    for k in range(int(width.max()) if len(width) else 0):
        here = width > k
        data[offset[here] + k] = ((values[here] >> (7 * k)) & 0x7F) | np.where(width[here] > k + 1, 0x80, 0)
    in_tile = np.bincount(np.repeat(tile, length), weights=width, minlength=tiles).astype(np.int64)
    ends, packed = np.cumsum(in_tile).tolist(), data.tobytes()
    return [packed[a:b] for a, b in zip([0, *ends], ends, strict=False)]


def clip_to_tile(parts, z: int, x: int, y: int, margin: float = 1.0 / 64):
    """The polygon cut to tile (z, x, y) grown by ``margin`` of its size, in lon/lat.

    Inside the tile the cut shape has the same inside and outside as the original, and
    its new edges lie outside the tile, so covers and pieces of the tile's descendants
    come out the same from either.  Rings that vanish are dropped.
    """
    w, e = float(tile_lon(x, z)), float(tile_lon(x + 1, z))
    n, s = float(tile_lat(y, z)), float(tile_lat(y + 1, z))
    dx, dy = (e - w) * margin, (n - s) * margin
    out = []
    for part in parts:
        rings = []
        for k, ring in enumerate(part):
            r = np.asarray(ring, dtype=float)[:, :2]
            if len(r) >= 2 and r[0, 0] == r[-1, 0] and r[0, 1] == r[-1, 1]:
                r = r[:-1]
            c = r
            for axis, bound, keep_low in ((0, w - dx, False), (0, e + dx, True), (1, s - dy, False), (1, n + dy, True)):
                c = _clip_side(c, axis, bound, keep_low)
            if len(c) >= 3:
                rings.append(np.vstack((c, c[:1])))
            elif k == 0:
                break
        if rings and len(rings[0]) >= 4:
            out.append(rings)
    return out


def _zigzag(v: int) -> int:
    return (v << 1) ^ (v >> 63)


_SMALL = [bytes([v]) for v in range(128)]


def _varint(v: int) -> bytes:
    if v < 128:
        return _SMALL[v]
    out = bytearray()
    while True:
        b = v & 0x7F
        v >>= 7
        if v:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _field(num: int, wire: int) -> bytes:
    return _varint((num << 3) | wire)


def _bytes_field(num: int, payload: bytes) -> bytes:
    return _field(num, 2) + _varint(len(payload)) + payload


def _value(v) -> bytes:
    if isinstance(v, bool):
        return _field(7, 0) + _varint(int(v))
    if isinstance(v, (int, np.integer)):
        iv = int(v)
        return _field(6, 0) + _varint(_zigzag(iv) & 0xFFFFFFFFFFFFFFFF)
    if isinstance(v, (float, np.floating)):
        return _field(3, 1) + struct.pack("<d", float(v))
    return _bytes_field(1, str(v).encode("utf-8"))


def encoded_properties(props: dict) -> list[tuple[str, bytes]]:
    """Names and encoded values of the properties that are not null."""
    return [(k, _value(v)) for k, v in props.items() if v is not None]


class Layer:
    """One MVT tile holding one layer, built feature by feature."""

    def __init__(self, name: str) -> None:
        self.name, self.features = name, 0
        self.keys: dict[str, int] = {}
        self.values: dict[bytes, int] = {}
        self.body = bytearray()

    def add(self, fid: int, commands: bytes, properties: list[tuple[str, bytes]]) -> None:
        """Add a polygon with its packed commands and ``encoded_properties``."""
        tags = b"".join(
            _varint(self.keys.setdefault(k, len(self.keys))) + _varint(self.values.setdefault(v, len(self.values)))
            for k, v in properties
        )
        feature = _field(1, 0) + _varint(fid) + (_bytes_field(2, tags) if tags else b"") + _field(3, 0) + _varint(3)
        self.body += _bytes_field(2, feature + _bytes_field(4, commands))
        self.features += 1

    def encoded(self) -> bytes:
        layer = _field(15, 0) + _varint(2) + _bytes_field(1, self.name.encode("utf-8")) + bytes(self.body)
        layer += b"".join(_bytes_field(3, k.encode("utf-8")) for k in self.keys)
        layer += b"".join(_bytes_field(4, v) for v in self.values)
        layer += _field(5, 0) + _varint(EXTENT)
        return _bytes_field(3, layer)


# ---------------------------------------------------------------- decoding

def _read_varint(buf: bytes, i: int) -> tuple[int, int]:
    shift = result = 0
    while True:
        b = buf[i]
        i += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            return result, i
        shift += 7


def _fields(buf: bytes):
    i = 0
    while i < len(buf):
        key, i = _read_varint(buf, i)
        num, wire = key >> 3, key & 7
        if wire == 0:
            v, i = _read_varint(buf, i)
        elif wire == 1:
            v, i = buf[i : i + 8], i + 8
        elif wire == 2:
            n, i = _read_varint(buf, i)
            v, i = buf[i : i + n], i + n
        elif wire == 5:
            v, i = buf[i : i + 4], i + 4
        else:
            raise ValueError("unsupported wire type")
        yield num, wire, v


def _decoded_value(buf: bytes) -> str | float | int | bool | None:
    """The value in a tile's value message, whose field number tells its type."""
    for number, _, v in _fields(buf):
        if number == 1:
            return v.decode("utf-8")
        if number in (2, 3):
            return struct.unpack("<f" if number == 2 else "<d", v)[0]
        if number == 4:
            return v - (1 << 64) if v >> 63 else v
        if number == 6:
            return (v >> 1) ^ -(v & 1)
        return bool(v) if number == 7 else v
    return None


def decode_tile(buf: bytes) -> list[dict]:
    """Layers of a tile: name, extent and features, each with id, type and properties."""
    layers = []
    for payload in (v for number, _, v in _fields(buf) if number == 3):
        layer = {"name": None, "extent": None, "version": None, "features": []}
        keys, values, features = [], [], []
        for number, _, v in _fields(payload):
            if number == 1:
                layer["name"] = v.decode("utf-8")
            elif number in (5, 15):
                layer["extent" if number == 5 else "version"] = v
            elif number in (2, 3, 4):
                (features, keys, values)[number - 2].append(v)
        # Features share names and values, so each is decoded once.
        names, decoded = [k.decode("utf-8") for k in keys], [_decoded_value(v) for v in values]
        for feature in features:
            parts = {number: v for number, _, v in _fields(feature)}
            tags, at = [], 0
            while at < len(parts.get(2, b"")):
                tag, at = _read_varint(parts[2], at)
                tags.append(tag)
            properties = {names[k]: decoded[v] for k, v in zip(tags[::2], tags[1::2], strict=True)}
            layer["features"].append({"id": parts.get(1), "type": parts.get(3), "properties": properties})
        layers.append(layer)
    return layers
