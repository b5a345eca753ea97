"""Extent and tile jobs over a folder of tables (the catalog comes from ``fim_docs``).

Flood shapes are read from the catalog's documents; simplification runs once per job
and its result is written to the checkpoint folder, because every tile job reads it
several times.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floodlake.operators import extents as X
from floodlake.operators import tiles as TI
from floodlake.operators.clicks import points_in_shapes
from floodlake.operators.recurrence import recurrence
from floodlake.plans import catalog as cat
from floodlake.session import cut_lineage, read_table, scratch_path
from floodlake.sources import extent_files, metadata

# Catalog fields attached to features before tiling.
ENRICH_FIELDS = ["quality", "source", "access_rights", "file_name"]
# The map layer's example filter.
LAYER_TIERS = ["Tier_3"]
LAYER_DATE_MIN = 20150101
LAYER_DATE_MAX = 20191231
CAP_ZOOM = 7
# The example map view.
VIEWPORT = (-96.0, 29.0, -94.5, 30.5)
VIEWPORT_ZOOM = 9


def shapes(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Catalog records with a usable flood shape (``feature_id = id``) and these fields."""
    return X.with_shapes(cat.catalog(spark, root, ["geometry", *columns]))


def simplified(spark: SparkSession, root: str) -> DataFrame:
    feats, _ = X.build_extents(shapes(spark, root, *X.SOURCE_FIELDS))
    return cut_lineage(feats, "extents")


def simplify_extents(spark: SparkSession, root: str) -> DataFrame:
    return cut_lineage(X.simplify(shapes(spark, root)), "simplified").filter(F.col("geom").isNotNull())


def measure_extents(spark: SparkSession, root: str) -> DataFrame:
    return X.measure(shapes(spark, root))


def build_extents(spark: SparkSession, root: str) -> DataFrame:
    """Extent features with catalog properties; also written as GeoJSON lines and Parquet."""
    feats = simplified(spark, root)
    out = scratch_path(spark, "extents")
    if X.write_geojson_lines(feats, os.path.join(out, "geojsonl")):
        feats.write.mode("errorifexists").parquet(os.path.join(out, "parquet"))
    return feats.drop("geom", "vertices", "s3_prefix", "source", "access_rights")


def invalid_extents_report(spark: SparkSession, root: str) -> DataFrame:
    """Catalog records whose flood shape is missing, broken or crosses itself."""
    documents = metadata.object_documents(cat.listing(spark, root))
    return X.shape_problems(documents).join(cat.catalog(spark, root, []).select("s3_key", "id"), "s3_key").select("s3_key", "id", "problem")


def read_extents(spark: SparkSession, root: str) -> DataFrame:
    """The extent features written in both file formats and read back, with the size of their shapes."""
    feats, out = simplified(spark, root), scratch_path(spark, "extents")
    if not X.write_geojson_lines(feats, f"{out}/geojson"):
        raise ValueError("no features to write")
    extent_files.write_geoparquet(feats.drop("vertices"), f"{out}/geoparquet")
    parts = F.col("geom.parts")
    rings = F.aggregate(parts, F.lit(0), lambda n, p: n + F.size(p))
    read = [
        extent_files.read_extents(spark, f"{out}/{name}", name).select(
            F.lit(name).alias("format"), "feature_id", "site_id", "tier", "event_date",
            F.size(parts).alias("parts"), rings.alias("rings"),
        )
        for name in ("geojson", "geoparquet")
    ]
    return read[0].unionByName(read[1])


def enrich_extents(spark: SparkSession, root: str) -> DataFrame:
    c = cat.catalog(spark, root, ["geometry", *ENRICH_FIELDS])
    feats = cut_lineage(X.simplify(X.with_shapes(c)), "simplified").filter(F.col("geom").isNotNull())
    return X.enrich(feats.select("feature_id"), c, ENRICH_FIELDS)


def prepare_tile_features(spark: SparkSession, root: str) -> DataFrame:
    """Extent features conformed for tiling, with the requested catalog fields."""
    c = cat.catalog(spark, root, ["geometry", *X.SOURCE_FIELDS, *ENRICH_FIELDS])
    feats, _ = X.build_extents(X.with_shapes(c))
    return X.prepare_for_tiles(X.enrich(feats, c, ENRICH_FIELDS), ENRICH_FIELDS)


def _layer_features(spark: SparkSession, root: str) -> DataFrame:
    return shapes(spark, root, "tier", "event_ts").select("feature_id", "tier", "event_ts")


def filter_tile_features(spark: SparkSession, root: str) -> DataFrame:
    return TI.filter_features(_layer_features(spark, root), LAYER_TIERS, LAYER_DATE_MIN, LAYER_DATE_MAX)


def cap_by_zoom(spark: SparkSession, root: str) -> DataFrame:
    passing = TI.filter_features(_layer_features(spark, root), LAYER_TIERS, LAYER_DATE_MIN, LAYER_DATE_MAX)
    return TI.cap_by_zoom(passing, CAP_ZOOM)


def viewport_features(spark: SparkSession, root: str) -> DataFrame:
    s = shapes(spark, root, "tier", "event_ts")
    m = X.measure(s)
    w, so, e, n = VIEWPORT
    in_view = (F.col("west") <= e) & (F.col("east") >= w) & (F.col("south") <= n) & (F.col("north") >= so)
    visible = s.select("feature_id", "tier", "event_ts").join(m.filter(in_view).select("feature_id"), "feature_id")
    return TI.cap_by_zoom(TI.filter_features(visible, []), VIEWPORT_ZOOM)


def first_clicks(probes: DataFrame) -> DataFrame:
    """One row per probe id: the row received first (repeats are the same click)."""
    w = Window.partitionBy("probe_id").orderBy(F.col("received_at").asc(), F.col("probed_at").asc())
    return probes.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def features_at_points(spark: SparkSession, root: str) -> DataFrame:
    probes = first_clicks(read_table(spark, root, "map_probes"))
    return points_in_shapes(probes.select("probe_id", "lon", "lat"), shapes(spark, root))


def flood_recurrence(spark: SparkSession, root: str) -> DataFrame:
    """How often each cell of a 0.01 degree grid was seen flooded."""
    return recurrence(shapes(spark, root, "date_ymd"))


def _pairs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    feats = simplified(spark, root)
    return feats, cut_lineage(TI.pyramid(feats), "tile-pairs")


def tile_pyramid(spark: SparkSession, root: str) -> DataFrame:
    _, pairs = _pairs(spark, root)
    return pairs


def tile_counts_by_zoom(spark: SparkSession, root: str) -> DataFrame:
    _, pairs = _pairs(spark, root)
    return TI.counts_by_zoom(pairs)


def tileset_summary(spark: SparkSession, root: str) -> DataFrame:
    feats, pairs = _pairs(spark, root)
    return TI.summary(feats, pairs)


def publish_tiles(
    feats: DataFrame, pairs: DataFrame, out: str, overwrite: bool = False, include: Iterable[str] = ()
) -> DataFrame:
    """Write every tile and the tileset metadata under ``out``; return the manifest.

    Tiles carry the usual properties and those in ``include`` that the features have.
    """
    manifest = TI.write_tiles(TI.pyramid_pieces(feats, include=include), out, overwrite=overwrite)
    manifest = cut_lineage(manifest, "tile-manifest")
    summary = TI.summary(feats, pairs).first()
    if summary is not None:
        TI.write_tileset_metadata(summary.asDict(), out, TI.carried_properties(feats, include))
    return manifest


def write_tiles(spark: SparkSession, root: str) -> DataFrame:
    feats, pairs = _pairs(spark, root)
    return publish_tiles(feats, pairs, scratch_path(spark, "tiles"))


def tiles_from_features(features: DataFrame, out: str, include: list[str] | None = None) -> DataFrame:
    """Conform extent features, cut the pyramid and publish its tiles under ``out``.

    The features can come from the catalog or from a file read by ``read_extents``.
    """
    conformed = cut_lineage(X.prepare_for_tiles(features, include), "tile-features")
    return publish_tiles(conformed, cut_lineage(TI.pyramid(conformed), "tile-pairs"), out, include=include or ())


def enriched_features(spark: SparkSession, root: str) -> DataFrame:
    """Extent features with the requested catalog fields."""
    c = cat.catalog(spark, root, ["geometry", *X.SOURCE_FIELDS, *ENRICH_FIELDS])
    feats, _ = X.build_extents(X.with_shapes(c))
    return X.enrich(feats, c, ENRICH_FIELDS)


def build_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Tile build end to end: extents joined with catalog fields, conformed, cut, written."""
    return tiles_from_features(enriched_features(spark, root), scratch_path(spark, "tiles"), ENRICH_FIELDS)


# What map clients read from a feature of the tiles.
CLIENT_FIELDS = (
    "feature_id string, site_id string, tier string, event_date string, event_ts int, metadata_url string, s3_prefix string, "
    "geom_version int, resolution_m double, huc8 string, state string, basin string, source string, access_rights string, "
    "quality string, file_name string"
)


def read_tiles(spark: SparkSession, root: str) -> DataFrame:
    """The properties of every feature as the published tiles carry them.

    All tiles with a feature should agree; one that does not shows up as a second row.
    """
    out = scratch_path(spark, "tiles")
    manifest = tiles_from_features(enriched_features(spark, root), out, ENRICH_FIELDS)
    # A feature's properties are the same text in all its tiles, which is parsed once.
    found = TI.read_tiles(manifest, out).select("properties").distinct()
    return found.select(F.from_json("properties", CLIENT_FIELDS).alias("p")).select("p.*").distinct()
