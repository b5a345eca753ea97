"""Flood extent features: measure, simplify, attach catalog fields, write.

Shapes are ``STRUCT<type, parts>`` (see ``functions.geometry``).  Measuring is pure
Column arithmetic; simplification runs per task over Arrow batches (numpy), because
Douglas–Peucker with a topology check has no built-in expression.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floodlake.functions import geometry as G
from floodlake.functions.shape_arrays import shape_column, shape_parts
from floodlake.functions.shape_problems import shape_problem
from floodlake.functions.simplify import simplify_shapes
from floodlake.operators.fields import GEOMETRY_KEY, member
from floodlake.session import spread

# Simplification tolerance in Web-Mercator metres.
TOLERANCE_M = 20.0
# Properties of an extent feature, in output order.
EXTENT_PROPERTIES = [
    "feature_id", "site_id", "tier", "event_date", "event_ts", "metadata_url", "s3_prefix", "geom_version",
    "resolution_m", "huc8", "state", "basin", "source", "access_rights", "centroid", "bbox", "return_period",
]
# Catalog fields that an extent feature's properties come from.
SOURCE_FIELDS = [
    "site", "tier", "date_ymd", "event_ts", "json_url", "s3_prefix", "resolution_m", "huc8", "state", "basin", "source",
    "access_rights", "centroid", "return_period",
]


def with_shapes(catalog: DataFrame) -> DataFrame:
    """Records whose geometry is a usable Polygon or MultiPolygon, ``feature_id = id``."""
    return catalog.filter(F.col("geometry").isNotNull())


def measure(shapes: DataFrame, geom: str = "geometry") -> DataFrame:
    """Planar area (square degrees), area centroid and bounds of each shape."""
    m = G.planar_measure(F.col(geom))
    b = G.bounds(F.col(geom))
    return shapes.select(
        F.col("feature_id"),
        m["area"].alias("area_deg2"),
        m["cx"].alias("centroid_lon"),
        m["cy"].alias("centroid_lat"),
        b[0].alias("west"),
        b[1].alias("south"),
        b[2].alias("east"),
        b[3].alias("north"),
    )


_SIMPLIFIED = T.StructType(
    [
        T.StructField("feature_id", T.StringType()),
        T.StructField("geom", G.GEOMETRY),
        T.StructField("vertices", T.IntegerType()),
    ]
)


def _simplifier(tolerance: float):
    def run(batches):
        for batch in batches:
            found = simplify_shapes(shape_parts(batch.column("parts")), tolerance)
            empty = pa.array([s is None for s in found], pa.bool_())
            geom = pa.StructArray.from_arrays(
                [batch.column("type"), shape_column([s or [] for s in found])], fields=list(_GEOM_ARROW), mask=empty
            )
            vertices = pa.array([None if s is None else sum(len(r) for part in s for r in part) for s in found], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("feature_id"), geom, vertices], names=["feature_id", "geom", "vertices"])

    return run


_GEOM_ARROW = pa.struct(
    [("type", pa.string()), ("parts", pa.list_(pa.list_(pa.list_(pa.list_(pa.float64())))))]
)


def simplify(shapes: DataFrame, tolerance: float = TOLERANCE_M) -> DataFrame:
    """``feature_id, geom, vertices``; ``geom`` is null when no valid simplification exists."""
    staged = shapes.select(
        F.col("feature_id"), F.col("geometry.type").alias("type"), F.col("geometry.parts").alias("parts")
    )
    staged = spread(staged, "feature_id")
    return staged.mapInArrow(_simplifier(tolerance), _SIMPLIFIED)


def build_extents_table(catalog: DataFrame, tolerance: float = TOLERANCE_M) -> DataFrame:
    """Every shape's properties with its simplified ``geom`` (null when simplification failed)."""
    shapes = with_shapes(catalog)
    simplified = simplify(shapes, tolerance)
    props = shapes.select(
        "feature_id",
        F.col("site").alias("site_id"),
        "tier",
        F.col("date_ymd").alias("event_date"),
        "event_ts",
        F.col("json_url").alias("metadata_url"),
        "s3_prefix",
        "geom_version",
        "resolution_m",
        "huc8",
        "state",
        "basin",
        "source",
        "access_rights",
        "centroid",
        "return_period",
        "s3_key",
    )
    return props.join(simplified, "feature_id")


def split_extents(built: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(features with the bbox of the simplified shape, 'geometry' error rows)."""
    feats = built.filter(F.col("geom").isNotNull()).withColumn("bbox", G.bounds(F.col("geom")))
    feats = feats.select(*EXTENT_PROPERTIES, "vertices", "geom")
    failed = built.filter(F.col("geom").isNull()).select(
        "s3_key",
        F.lit("geometry").alias("error_kind"),
        F.lit("Flood geometry could not be simplified into a valid shape").alias("message"),
        F.lit(None).cast("int").alias("line"),
        F.lit(None).cast("int").alias("column"),
    )
    return feats, failed


def build_extents(catalog: DataFrame, tolerance: float = TOLERANCE_M) -> tuple[DataFrame, DataFrame]:
    """Extent features (17 properties and ``geom``) and 'geometry' error rows.

    The bbox is that of the simplified shape.  A record whose shape cannot be
    simplified keeps its catalog row and gets an error row instead of a feature.
    Callers that use both outputs should materialise ``build_extents_table`` once and
    split it, as the catalog build does.
    """
    return split_extents(build_extents_table(catalog, tolerance))


def shape_problems(documents: DataFrame) -> DataFrame:
    """``s3_key, problem`` of each document (``s3_key, doc``) whose flood shape is missing or broken.

    The problem is the first that applies: missing, malformed, empty, short_ring, open_ring,
    crossing (edges cross) or hole_outside.
    """

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            problems = pa.array([shape_problem(text) for text in batch.column(1).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), problems], ["s3_key", "problem"])

    shapes = documents.select("s3_key", F.to_json(member(F.col("doc"), GEOMETRY_KEY)).alias("shape"))
    return spread(shapes, "s3_key").mapInArrow(check, "s3_key string, problem string").where("problem IS NOT NULL")


def geojson_geometry(geom: Column) -> Column:
    """GeoJSON geometry object of a shape struct (Polygon when it has one part)."""
    parts = geom.getField("parts")
    single = (geom.getField("type") == "Polygon") & (F.size(parts) == 1)
    return F.when(
        geom.isNotNull(),
        F.when(single, F.to_json(F.struct(F.lit("Polygon").alias("type"), parts[0].alias("coordinates")))).otherwise(
            F.to_json(F.struct(F.lit("MultiPolygon").alias("type"), parts.alias("coordinates")))
        ),
    )


def write_geojson_lines(features: DataFrame, path: str) -> bool:
    """Write one GeoJSON Feature per line, properties in a fixed order.

    Returns False (and writes nothing) when there are no features.
    """
    if features.limit(1).count() == 0:
        return False
    props = F.to_json(F.struct(*[F.col(c) for c in EXTENT_PROPERTIES]), {"ignoreNullFields": "false"})
    line = F.concat(
        F.lit('{"type": "Feature", "geometry": '), geojson_geometry(F.col("geom")),
        F.lit(', "properties": '), props, F.lit("}"),
    )
    features.select(line.alias("value")).write.mode("errorifexists").text(path)
    return True


def enrich(features: DataFrame, catalog: DataFrame, include: list[str]) -> DataFrame:
    """Left-join requested catalog fields to features by id; the first record per id wins.

    The first record per id comes from a rank-1 window, which Spark limits per
    partition before the shuffle.  Requested names the catalog lacks are ignored; a
    field the features already carry keeps the feature's value unless it is null.
    """
    wanted = [c for c in dict.fromkeys(include) if c in catalog.columns and c != "id"]
    first = Window.partitionBy("id").orderBy("s3_key")
    one = (
        catalog.select("id", "s3_key", *wanted)
        .withColumn("_r", F.row_number().over(first))
        .filter("_r = 1")
        .select(F.col("id").alias("_cid"), *[F.col(c).alias(f"_c_{c}") for c in wanted])
    )
    joined = features.join(one, features["feature_id"] == one["_cid"], "left")
    cols = []
    for c in features.columns:
        if c in wanted:
            cols.append(F.coalesce(F.col(c), F.col(f"_c_{c}")).alias(c))
        else:
            cols.append(F.col(c))
    cols += [F.col(f"_c_{c}").alias(c) for c in wanted if c not in features.columns]
    return joined.select(*cols)


# Columns that may carry a feature's date, in order of preference; the first that
# exists is used for every row.
DATE_COLUMNS = [
    "event_date", "date", "eventDate", "flood_date",
    "Date of Flood /Synthetic Flooding Event (return period (years))",
]
# General date formats tried after an eight-digit YYYYMMDD, ISO first.
DATE_FORMATS = ["yyyy-MM-dd", "yyyy-MM-dd'T'HH:mm:ss", "yyyy/MM/dd", "MM/dd/yyyy"]
TILE_KEPT = [
    "feature_id", "site_id", "tier", "event_date", "event_ts", "metadata_url", "s3_prefix", "geom_version",
    "resolution_m", "huc8", "state", "basin", "source", "access_rights", "centroid", "bbox",
]


def _general_date(text: Column) -> Column:
    t = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    eight = F.when(t.rlike(r"^[0-9]{8}$"), F.try_to_date(t, F.lit("yyyyMMdd")))
    others = [F.try_to_date(t, F.lit(fmt)) for fmt in DATE_FORMATS]
    return F.when(t.rlike(r"^[0-9]{8}$"), eight).otherwise(F.coalesce(*others))


def prepare_for_tiles(extents: DataFrame, include: list[str] | None = None) -> DataFrame:
    """Conform extent features for tiling: defaults, one date column, 16 properties + extras.

    ``feature_id`` falls back to ``id`` and then to a hash of the shape; ``tier``
    defaults to 'Unknown_Tier' (nulls too); ``site_id`` to ``site`` and then the id;
    ``geom_version`` to 1.  The centroid is the planar area centroid and the box the
    bounds of the shape itself.
    """
    cols = set(extents.columns)

    def has(c):
        return c in cols

    fid = F.coalesce(*([F.col("feature_id")] if has("feature_id") else []) + ([F.col("id")] if has("id") else []),
                     F.sha1(F.to_json(F.col("geom"))))
    tier = F.coalesce(F.col("tier"), F.lit("Unknown_Tier")) if has("tier") else F.lit("Unknown_Tier")
    site = F.coalesce(
        *([F.col("site_id")] if has("site_id") else []) + ([F.col("site")] if has("site") else []), fid
    )
    date_col = next((c for c in DATE_COLUMNS if has(c)), None)
    if date_col is None:
        day = F.lit(None).cast("date")
    elif dict(extents.dtypes)[date_col] == "date":
        day = F.col(f"`{date_col}`")
    else:
        day = _general_date(F.col(f"`{date_col}`").cast("string"))
    m = G.planar_measure(F.col("geom"))
    values = {
        "feature_id": fid,
        "site_id": site,
        "tier": tier,
        "event_date": day,
        "event_ts": F.date_format(day, "yyyyMMdd").cast("int"),
        "geom_version": F.coalesce(F.col("geom_version"), F.lit(1)) if has("geom_version") else F.lit(1),
        "centroid": F.when(m["cx"].isNotNull(), F.array(m["cx"], m["cy"])),
        "bbox": G.bounds(F.col("geom")),
    }
    out = []
    for c in TILE_KEPT:
        if c in values:
            out.append(values[c].alias(c))
        elif has(c):
            out.append(F.col(c))
        else:
            out.append(F.lit(None).cast("string").alias(c))
    extras = [F.col(c) for c in (include or []) if has(c) and c not in TILE_KEPT]
    return extents.filter(F.col("geom").isNotNull()).select(*out, *extras, "geom")
