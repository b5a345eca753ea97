"""Geometry as nested arrays, with Column expressions for parsing and measuring.

A geometry is ``STRUCT<type STRING, parts ARRAY<ARRAY<ARRAY<ARRAY<DOUBLE>>>>>``: parts,
rings, positions, ``[x, y]``.  A Polygon becomes one part.  Shoelace sums, bounds and
validity tests use Spark's higher-order functions, so they stay in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

POSITION = T.ArrayType(T.DoubleType())
RING = T.ArrayType(POSITION)
POLYGON = T.ArrayType(RING)
PARTS = T.ArrayType(POLYGON)
GEOMETRY = T.StructType([T.StructField("type", T.StringType()), T.StructField("parts", PARTS)])
GEOMETRY_DDL = "struct<type:string,parts:array<array<array<array<double>>>>>"

# One schema for the geometry's head, so that reading its type and its coordinates in
# one projection parses the text once (common subexpression).
_HEAD = "struct<type:string,coordinates:string>"


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a lambda-bound variable).

    Measures and conversions reuse intermediate values several times; binding them to a
    lambda variable keeps the expression tree linear instead of copying sub-trees.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def polygon_parts(geojson_text: Column) -> Column:
    """Parts of a GeoJSON Polygon or MultiPolygon given as JSON text, else null.

    The coordinates are read straight into arrays by the JSON reader, which is much
    cheaper than walking a VARIANT.
    """
    head = F.from_json(geojson_text, _HEAD)
    coords = head.getField("coordinates")
    return F.when(
        head.getField("type") == "Polygon", F.array(F.from_json(coords, POLYGON))
    ).when(head.getField("type") == "MultiPolygon", F.from_json(coords, PARTS))


def geometry_type(geojson_text: Column) -> Column:
    return F.from_json(geojson_text, _HEAD).getField("type")


def valid_parts(parts: Column) -> Column:
    """True when there is at least one ring, every ring has four or more positions and
    every position is two finite numbers."""
    return parts.isNotNull() & _check(parts)


def _check(parts: Column) -> Column:
    return (
        (F.size(parts) > 0)
        & F.exists(parts, lambda p: F.size(p) > 0)
        & F.forall(
            parts,
            lambda p: F.forall(
                p,
                lambda r: (F.size(r) >= 4)
                & F.forall(
                    r,
                    lambda q: (F.size(q) >= 2)
                    & q[0].isNotNull()
                    & q[1].isNotNull()
                    & ~F.isnan(q[0])
                    & ~F.isnan(q[1]),
                ),
            ),
        )
    )


def all_positions(geom: Column) -> Column:
    """Every position of the geometry as one flat array."""
    return F.flatten(F.flatten(geom.getField("parts")))


def bounds(geom: Column) -> Column:
    """``[west, south, east, north]`` over all positions, null for a null geometry."""
    pts = all_positions(geom)
    xs = F.transform(pts, lambda q: q[0])
    ys = F.transform(pts, lambda q: q[1])
    return F.when(
        geom.isNotNull(), F.array(F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys))
    )


def _ring_sums(ring: Column) -> Column:
    """Shoelace terms of one ring: struct(a2, cx, cy) with signed doubled area and
    six times the first moments.

    Sums run on coordinates relative to the ring's first position, which keeps the
    products small (projected coordinates are in the millions); the moments are
    shifted back exactly (M = M' + o·A).
    """
    ox, oy = ring[0][0], ring[0][1]
    zero = F.struct(F.lit(0.0).alias("a2"), F.lit(0.0).alias("cx"), F.lit(0.0).alias("cy"))
    local = let(
        F.transform(ring, lambda q: F.array(q[0] - ox, q[1] - oy)),
        lambda r: F.aggregate(
            F.sequence(F.lit(0), F.size(r) - 2), zero, lambda acc, i: _accumulate(acc, r[i], r[i + 1])
        ),
    )
    return let(
        local,
        lambda m: F.struct(
            m["a2"].alias("a2"),
            (m["cx"] + 3.0 * ox * m["a2"]).alias("cx"),
            (m["cy"] + 3.0 * oy * m["a2"]).alias("cy"),
        ),
    )


def _accumulate(acc: Column, p: Column, q: Column) -> Column:
    cross = p[0] * q[1] - q[0] * p[1]
    return F.struct(
        (acc["a2"] + cross).alias("a2"),
        (acc["cx"] + (p[0] + q[0]) * cross).alias("cx"),
        (acc["cy"] + (p[1] + q[1]) * cross).alias("cy"),
    )


def planar_measure(geom: Column) -> Column:
    """struct(area, cx, cy): planar area (shells add, holes subtract, any winding) and centroid.

    Each ring's area is taken as an absolute value and signed by its role, and its
    moments are flipped with it, so rings may wind either way.  The centroid is null
    when the area is zero.
    """
    rings = F.flatten(
        F.transform(
            geom.getField("parts"),
            lambda p: F.transform(
                p, lambda r, i: F.struct(F.when(i == 0, F.lit(1.0)).otherwise(F.lit(-1.0)).alias("role"), r.alias("ring"))
            ),
        )
    )
    per_ring = F.transform(
        rings,
        lambda t: F.struct(t["role"].alias("role"), let(_closed(t["ring"]), _ring_sums).alias("s")),
    )
    total = F.aggregate(
        per_ring,
        F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my")),
        lambda acc, t: F.struct(
            (acc["a"] + t["role"] * F.abs(t["s"]["a2"]) / 2.0).alias("a"),
            (acc["mx"] + t["role"] * F.signum(t["s"]["a2"]) * t["s"]["cx"] / 6.0).alias("mx"),
            (acc["my"] + t["role"] * F.signum(t["s"]["a2"]) * t["s"]["cy"] / 6.0).alias("my"),
        ),
    )
    return F.when(
        geom.isNotNull(),
        let(
            total,
            lambda t: F.struct(
                t["a"].alias("area"),
                F.when(t["a"] != 0, t["mx"] / t["a"]).alias("cx"),
                F.when(t["a"] != 0, t["my"] / t["a"]).alias("cy"),
            ),
        ),
    )


def _closed(ring: Column) -> Column:
    """The ring with its first position appended when it is not already closed."""
    first = ring[0]
    last = F.element_at(ring, -1)
    return F.when((first[0] == last[0]) & (first[1] == last[1]), ring).otherwise(
        F.concat(ring, F.array(first))
    )


def point_in_geometry(geom: Column, x: Column, y: Column) -> Column:
    """Even-odd ray test per part: inside a shell and outside its holes."""
    return F.exists(
        geom.getField("parts"),
        lambda p: F.aggregate(
            p,
            F.lit(0),
            lambda acc, r: acc + F.when(let(_closed(r), lambda c: _crossings_odd(c, x, y)), F.lit(1)).otherwise(F.lit(0)),
        )
        % 2
        == 1,
    )


def _crossings_odd(r: Column, x: Column, y: Column) -> Column:
    n = F.size(r)
    crossings = F.aggregate(
        F.sequence(F.lit(0), n - 2),
        F.lit(0),
        lambda acc, i: acc
        + F.when(
            ((r[i][1] > y) != (r[i + 1][1] > y))
            & (
                x
                < (r[i + 1][0] - r[i][0]) * (y - r[i][1]) / (r[i + 1][1] - r[i][1]) + r[i][0]
            ),
            F.lit(1),
        ).otherwise(F.lit(0)),
    )
    return crossings % 2 == 1
