"""Scanning a folder tree of documents and reading written extents back.

The files written here are made up for the test, including one with invalid UTF-8.
"""

import os

from pyspark.sql import functions as F

from floodlake.operators import extents as X
from floodlake.sources import metadata
from floodlake.sources.extent_files import read_extents


def test_scan_keeps_metadata_files_and_repairs_bytes(spark, scratch_dir):
    root = os.path.join(scratch_dir, "bucket")
    files = {
        "FIM_Database/Tier_1/S/a_metadata.json": b'{"a": 1}',
        "FIM_Database/Tier_1/S/b_METADATA.JSON": b'{"b": "\xff"}',
        "FIM_Database/Tier_1/S/c.json": b"{}",
        "FIM_Database/Tier_1/S/d_BM.tif": b"\x00\x01",
    }
    for key, data in files.items():
        os.makedirs(os.path.dirname(os.path.join(root, key)), exist_ok=True)
        with open(os.path.join(root, key), "wb") as fh:
            fh.write(data)
    got = {r.s3_key: r for r in metadata.scan_metadata(spark, root).collect()}
    assert set(got) == {"FIM_Database/Tier_1/S/a_metadata.json", "FIM_Database/Tier_1/S/b_METADATA.JSON"}
    assert got["FIM_Database/Tier_1/S/b_METADATA.JSON"].raw == '{"b": "�"}'
    assert got["FIM_Database/Tier_1/S/a_metadata.json"].size == 8


def test_geojson_lines_round_trip(spark, scratch_dir):
    ring = [[-95.0, 29.0], [-94.0, 29.0], [-94.0, 30.0], [-95.0, 29.0]]
    rows = [("f1", "Tier_1", ("Polygon", [[ring]])), ("f2", None, ("MultiPolygon", [[ring], [ring]]))]
    df = spark.createDataFrame(rows, "feature_id string, tier string, geom struct<type:string,parts:array<array<array<array<double>>>>>")
    for c in X.EXTENT_PROPERTIES:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    path = os.path.join(scratch_dir, "lines")
    assert X.write_geojson_lines(df, path)
    back = {r.feature_id: r for r in read_extents(spark, path, "geojson").collect()}
    assert back["f1"].tier == "Tier_1" and back["f1"].geom.parts == [[ring]]
    assert back["f2"].geom.type == "MultiPolygon" and len(back["f2"].geom.parts) == 2
    assert not X.write_geojson_lines(df.filter("false"), os.path.join(scratch_dir, "none"))
