"""Extent files written and read back, in every form that other tools use."""

import datetime as dt
import json
import os
import struct
import warnings

import pytest
from pyspark.sql import functions as F

from floodlake.functions.wkb import decode, encode
from floodlake.operators.extents import EXTENT_PROPERTIES, write_geojson_lines
from floodlake.plans.extents import tiles_from_features
from floodlake.sources.extent_files import read_extents, write_geoparquet

RING = [[-95.0, 29.0], [-94.5, 29.0], [-94.5, 29.1 + 0.2], [-95.0, 29.0]]
HOLE = [[-94.6, 29.05], [-94.55, 29.05], [-94.55, 29.06], [-94.6, 29.05]]
SHAPES = [("Polygon", [[RING, HOLE]]), ("MultiPolygon", [[RING]]), ("MultiPolygon", [[RING, HOLE], [HOLE]])]
SCHEMA = (
    "feature_id string, site_id string, tier string, event_date date, event_ts int, metadata_url string, s3_prefix string, "
    "geom_version int, resolution_m double, huc8 string, state string, basin string, source string, access_rights string, "
    "centroid array<double>, bbox array<double>, return_period int, geom struct<type:string,parts:array<array<array<array<double>>>>>"
)


@pytest.fixture()
def features(spark):
    rest = ["https://x/é.json", "p/", 1, 0.5, "01204", None, 'a "b"', "", None, [1.5, 2.0], [0.0, 0.0, 1.0, 1.0], None]
    rows = [(f"f{i}", "site", "Tier_1", dt.date(2020, 5, i + 1), 20200501 + i, *rest, shape) for i, shape in enumerate(SHAPES)]
    return spark.createDataFrame(rows, SCHEMA)


def rows(frame):
    return sorted((r.asDict(recursive=True) for r in frame.select(*EXTENT_PROPERTIES, "geom").collect()), key=lambda r: r["feature_id"])


@pytest.mark.parametrize("name, write", [("geojson", write_geojson_lines), ("geoparquet", write_geoparquet)])
def test_both_formats_give_the_same_features(features, scratch_dir, name, write, spark):
    path = os.path.join(scratch_dir, "out")
    assert write(features.repartition(2), path)
    back, given = rows(read_extents(spark, path, name)), rows(features)
    if name == "geojson":  # a MultiPolygon keeps its type, all else too
        assert [r["geom"]["type"] for r in back] == [s[0] for s in SHAPES]
    assert back == given
    assert not write(features.limit(0), os.path.join(scratch_dir, "none"))


def collection(*features, **members):
    return {"type": "FeatureCollection", **members, "features": list(features)}


def feature(geometry, **properties):
    return {"type": "Feature", "properties": properties, "geometry": geometry}


@pytest.mark.parametrize("indent", [None, 2])
def test_feature_collection(spark, scratch_dir, indent):
    shapes = [{"type": "Polygon", "coordinates": [RING]}, None, {"type": "Polygon", "coordinates": []}, {"type": "Point", "coordinates": [1, 2]}]
    path = os.path.join(scratch_dir, "all.geojson")
    with open(path, "w") as out:
        json.dump(collection(*[feature(s, id=str(i), flood_date="2020-01-02") for i, s in enumerate(shapes)]), out, indent=indent)
    with warnings.catch_warnings():
        warnings.simplefilter("error", UserWarning)
        found = read_extents(spark, path, "geojson").collect()
    assert [(r["id"], r["flood_date"], r["geom"]["parts"]) for r in found] == [("0", "2020-01-02", [[RING]])]


def test_other_systems_warn_and_empty_files_fail(spark, scratch_dir, features):
    path = os.path.join(scratch_dir, "other.geojson")
    crs = {"type": "name", "properties": {"name": "urn:ogc:def:crs:EPSG::3857"}}
    with open(path, "w") as out:
        json.dump(collection(feature({"type": "Polygon", "coordinates": [RING]}, id="a"), crs=crs), out)
    with pytest.warns(UserWarning, match="3857"):
        assert read_extents(spark, path, "geojson").first()["geom"]["parts"] == [[RING]]
    with open(path, "w") as out:
        json.dump(collection(), out)
    with pytest.raises(ValueError, match="no features"):
        read_extents(spark, path, "geojson")


def test_tiles_start_from_a_file(spark, scratch_dir, features):
    path = os.path.join(scratch_dir, "file")
    write_geoparquet(features, path)
    tiles = tiles_from_features(read_extents(spark, path, "geoparquet"), os.path.join(scratch_dir, "tiles"))
    assert tiles.count() > 12 and tiles.where(F.col("size") <= 0).isEmpty()


@pytest.mark.parametrize("kind, parts", SHAPES)
def test_binary_shapes(kind, parts):
    assert decode(encode(kind, parts)) == (kind, parts)


def test_binary_shapes_of_other_tools():
    """Big-endian with heights, an extended head with a system, and a point."""
    points = struct.pack(">9d", 0, 0, 7, 1, 0, 7, 1, 1, 7)
    assert decode(struct.pack(">BIII", 0, 1003, 1, 3) + points) == ("Polygon", [[[[0, 0], [1, 0], [1, 1]]]])
    flat = struct.pack("<BIIIIdd", 1, 3 | 0x20000000, 4326, 1, 1, 5, 6)
    assert decode(flat) == ("Polygon", [[[[5, 6]]]])
    assert decode(struct.pack("<BIdd", 1, 1, 5, 6)) is None
