"""Published extent files: flood shapes with their properties, as GeoJSON or GeoParquet.

``read_extents`` gives features that the tile build can start from.  Other tools write
GeoJSON as one feature collection, this library as one feature per line; both are read.
"""

from __future__ import annotations

import json
import warnings
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from floodlake.functions import geometry as G
from floodlake.functions.wkb import decode, encode
from floodlake.sources.files import Folder

# Properties that are no text; all others are read as text from GeoJSON.
PROPERTY_TYPES = {
    "event_date": "date", "event_ts": "int", "geom_version": "int", "resolution_m": "double",
    "centroid": "array<double>", "bbox": "array<double>", "return_period": "int",
}
LON_LAT = ("4326", "CRS84")
FEATURE = "type string, crs string, geometry string, properties map<string,string>"
COLLECTION = "crs string, features array<struct<geometry:string,properties:map<string,string>>>"


def write_geoparquet(features: DataFrame, path: str) -> bool:
    """Write ``features`` (``geom`` and properties) as a folder of GeoParquet files.

    Each task writes one file under its partition's number, so a repeated task replaces its
    own.  Returns False, and writes nothing, when there are no features.
    """
    if features.isEmpty():
        return False
    columns = [c for c in features.columns if c != "geom"]
    about = {"version": "1.0.0", "primary_column": "geometry", "columns": {"geometry": {"encoding": "WKB", "geometry_types": []}}}

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder, writer, rows = Folder(path), None, 0
        for batch in batches:
            number = batch.column(0)[0].as_py()
            shapes = [encode(g["type"], g["parts"]) if g else None for g in batch.column(1).to_pylist()]
            table = pa.Table.from_arrays([*batch.columns[2:], pa.array(shapes, pa.binary())], [*columns, "geometry"])
            if writer is None:
                folder.system.create_dir(folder.path, recursive=True)
                schema = table.schema.with_metadata({"geo": json.dumps(about)})
                writer = pq.ParquetWriter(folder.place(f"part-{number:05d}.parquet"), schema, filesystem=folder.system)
            writer.write_table(table.replace_schema_metadata(writer.schema.metadata))
            rows += batch.num_rows
        if writer is not None:
            writer.close()
        yield pa.RecordBatch.from_pydict({"rows": pa.array([rows], pa.int64())})

    numbered = features.select(F.spark_partition_id().alias("number"), "geom", *columns)
    numbered.mapInArrow(write, "rows long").agg(F.sum("rows")).first()
    return True


def warn_of_system(name: object, path: str) -> None:
    """Warn about a coordinate system other than lon/lat; none means lon/lat."""
    text = name if isinstance(name, str) else json.dumps(name)
    if name is not None and not any(known in text for known in LON_LAT):
        warnings.warn(f"{path} is in {text[:200]}, not EPSG:4326; its coordinates are left as they are", stacklevel=3)


def typed(name: str, text: Column) -> Column:
    kind = PROPERTY_TYPES.get(name, "string")
    if kind == "string":
        return text
    return F.from_json(text, kind) if kind.startswith("array") else text.try_cast(kind)


def read_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Features of a GeoJSON file or folder: their properties and ``geom``."""
    lines = spark.read.text(path)
    first = lines.where(F.trim("value") != "").limit(1).select(F.get_json_object("value", "$.type")).first()
    if first and first[0] == "Feature":
        features = lines.select(F.from_json("value", FEATURE).alias("f")).select("f.*")
        systems = features
    else:  # one collection, however its text is broken into lines
        systems = spark.read.schema(COLLECTION).json(path, multiLine=True)
        features = systems.select(F.inline("features"))
    shape = F.struct(G.geometry_type(F.col("geometry")).alias("type"), G.polygon_parts(F.col("geometry")).alias("parts"))
    # GeoJSON has no fixed properties, so the file is read once for their names.
    names = [r[0] for r in features.select(F.explode(F.map_keys("properties"))).distinct().collect()]
    system = systems.agg(F.max("crs")).first()[0]
    warn_of_system(system, path)
    return features.select(*[typed(c, F.col("properties")[c]).alias(c) for c in sorted(names)], shape.alias("geom"))


def read_geoparquet(spark: SparkSession, path: str) -> DataFrame:
    """Features of a GeoParquet file or folder: their properties and ``geom``."""
    files = spark.read.parquet(path)
    # The column's name and system stand in each file's footer, of which one is read.
    one = Folder(files.inputFiles()[0]) if files.inputFiles() else None
    about = json.loads((pq.read_schema(one.path, filesystem=one.system).metadata or {}).get(b"geo", b"{}")) if one else {}
    column = about.get("primary_column", "geometry")
    warn_of_system(about.get("columns", {}).get(column, {}).get("crs"), path)
    others = [c for c in files.columns if c != column]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = [decode(data) if data else None for data in batch.column(0).to_pylist()]
            shapes = [dict(zip(("type", "parts"), s, strict=True)) if s else None for s in shapes]
            yield pa.RecordBatch.from_arrays([pa.array(shapes, kind), *batch.columns[1:]], ["geom", *others])

    kind = pa.struct([("type", pa.string()), ("parts", pa.list_(pa.list_(pa.list_(pa.list_(pa.float64())))))])
    schema = T.StructType([T.StructField("geom", G.GEOMETRY), *files.select(others).schema])
    features = files.select(column, *others).mapInArrow(read, schema)
    return features.select(*others, "geom")


READERS = {"geojson": read_geojson, "geoparquet": read_geoparquet}


def read_extents(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """Features of an extent file in ``geojson`` or ``geoparquet``, ready for tiling.

    Features without a polygon are dropped; a file without any other is an error.  A file
    that names no coordinate system is in lon/lat; for another system a warning is given.
    """
    features = READERS[file_format](spark, path).where("size(geom.parts) > 0 AND exists(geom.parts, p -> size(p) > 0)")
    if features.isEmpty():
        raise ValueError(f"no features in {path}")
    return features
