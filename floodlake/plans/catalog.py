"""Catalog jobs over a folder of tables: build, publish, refresh, derive and report.

Each public function takes ``(spark, root)``, where ``root`` holds the input tables as
``<name>.parquet``, and returns a DataFrame.  The document table (current versions,
parse outcome and the derived fields that the job reads) is computed once per call and
written to the session's checkpoint folder, so the JSON parsing never runs twice inside
one job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodlake.operators import catalog as C
from floodlake.operators import fields as fl
from floodlake.operators import presentation as P
from floodlake.operators import reports as R
from floodlake.operators import changes, events
from floodlake.session import read_table, scratch_path
from floodlake.sources import metadata, published

BUCKET = C.DEFAULT_BUCKET
# The map page's default selection, used by the selection queries.
SELECTED_TIERS = ["Tier_1", "Tier_2", "Tier_3", "Tier_4"]
SELECTED_START = dt.date(1997, 1, 1)
SELECTED_END = dt.date(1998, 12, 31)
SELECTED_RETURN_PERIODS = [100]
# Date used as the upper facet bound when no observed flood is dated.
FACET_TODAY = dt.date(2027, 1, 1)
# Catalog fields that the selection and the display table read.
SELECTION_FIELDS = ["tier", "date_ymd", "return_period"]
TABLE_FIELDS = [
    "tier", "date_ymd", "event_ts", "basin", "state", "resolution_m", "huc8", "quality", "tif_url", "json_url",
]
DETAIL_FIELDS = [
    "tier", "huc2", "huc4", "huc6", "huc8", "huc12", "date_ymd", "date_of_flood", "return_period", "basin", "quality",
    "tif_url", "gpkg_url", "json_url", "references",
]
# Catalog prefix in the bucket.
CATALOG_PREFIX = "FIM_Database/"
# Snapshot time of the refresh example.
REFRESH_CUTOFF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def listing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fim_docs")


def documents(
    spark: SparkSession, root: str, columns: list[str] | None = None, bucket: str = BUCKET
) -> DataFrame:
    """Every current metadata document with its outcome and derived fields (materialised)."""
    return C.document_table(listing(spark, root), bucket, columns)


def catalog(spark: SparkSession, root: str, columns: list[str] | None = None, bucket: str = BUCKET) -> DataFrame:
    """The numbered catalog; with ``columns``, only these fields beside ids, key and site."""
    needed = None if columns is None else ["base_id", "site", *columns]
    return C.catalog_from_documents(documents(spark, root, needed, bucket))


def selection(cat: DataFrame) -> DataFrame:
    return P.filter_catalog(cat, SELECTED_TIERS, SELECTED_START, SELECTED_END, SELECTED_RETURN_PERIODS)


def outcomes(table: DataFrame, cat: DataFrame) -> DataFrame:
    """One row per current key: 'record' with its final id, or 'error' with nulls."""
    ids = cat.select("s3_key", "id")
    is_record = F.col("status") != "error"
    return table.join(ids, "s3_key", "left").select(
        "s3_key",
        F.when(is_record, F.lit("record")).otherwise(F.lit("error")).alias("outcome"),
        "id",
        F.when(is_record, F.col("tier")).alias("tier"),
        F.when(is_record, F.col("site")).alias("site"),
    )


# ---------------------------------------------------------------- build and publish

def build_and_publish(spark: SparkSession, root: str, out: str, bucket: str = BUCKET, with_extents: bool = True):
    """The catalog build: records, errors and extent features, published under ``out``.

    Returns ``(document_table, catalog, manifest)``.  The numbered catalog and the
    simplified extents are each written once to the checkpoint folder, so the
    publishing writes (records, errors, extents) never recompute them.  A shape that
    cannot be simplified keeps its catalog row and adds a 'geometry' error row.
    """
    from floodlake.operators import extents as X
    from floodlake.session import cut_lineage

    table = documents(spark, root, bucket=bucket)
    cat = cut_lineage(C.catalog_from_documents(table), "catalog")
    errors = metadata.error_rows(table)
    extras = {}
    if with_extents:
        built = cut_lineage(X.build_extents_table(cat), "extents")
        feats, failed = X.split_extents(built)
        errors = errors.unionByName(failed)
        extras["extents"] = feats
    manifest = published.publish(C.publishable(cat), errors, out, extras=extras)
    if with_extents:
        X.write_geojson_lines(
            spark.read.parquet(manifest["extras"]["extents"]), f"{out}/runs/{manifest['run_id']}/extents_geojsonl"
        )
    return table, cat, manifest


def build_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish the catalog; report each current document's fate and final id."""
    out = scratch_path(spark, "catalog")
    table, _, manifest = build_and_publish(spark, root, out)
    records, _, _ = published.read_published(spark, out)
    return outcomes(table, records)


def publish_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Publish the catalog and return its manifest row."""
    out = scratch_path(spark, "catalog")
    _, _, manifest = build_and_publish(spark, root, out, with_extents=False)
    return published.manifest_frame(manifest)


READ_BACK_COLUMNS = ["id", "s3_key", "tier", "date_ymd", "return_period", "references"]


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Publish the catalog as JSON envelopes, read them back, return the records."""
    table = documents(spark, root)
    cat = C.publishable(C.catalog_from_documents(table))
    errors = metadata.error_rows(table)
    out = scratch_path(spark, "envelopes")
    published.write_envelopes(cat, errors, out)
    records, _ = published.read_envelopes(spark, out, cat.schema, errors.schema)
    return records.select(*READ_BACK_COLUMNS)


def refresh(spark: SparkSession, root: str, cutoff: dt.datetime = REFRESH_CUTOFF) -> tuple[str, DataFrame]:
    """Merge what was listed after ``cutoff`` into the catalog of what was listed before.

    The snapshot is the first committed state; the later rows are upserted as one batch
    (ids renumbered only within touched base ids), and the manifest records the cutoff.
    Returns the published folder and the changed keys.
    """
    from floodlake.operators import refresh as changes
    from floodlake.streaming import catalog_ingest

    rows = listing(spark, root)
    state_root = scratch_path(spark, "refresh")
    catalog_ingest.upsert_batch(rows.filter(F.col("listed_at") <= F.lit(cutoff)), 0, state_root)
    catalog_ingest.upsert_batch(rows.filter(F.col("listed_at") > F.lit(cutoff)), 1, state_root)
    merged = catalog_ingest.current_state(spark, state_root)
    records = merged.filter(F.col("status") != "error").withColumns(C.repeated_fields())
    out = state_root + "/published"
    published.publish(
        C.publishable(records),
        catalog_ingest.error_table(spark, state_root),
        out,
        notes={"cutoff": cutoff.strftime("%Y-%m-%dT%H:%M:%SZ")},
    )
    return out, changes.changed_keys(rows, cutoff)


def refresh_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the catalog; return the keys whose current version is new or changed."""
    return refresh(spark, root)[1]


# ---------------------------------------------------------------- documents

def parse_documents(spark: SparkSession, root: str) -> DataFrame:
    return metadata.parsed_current_documents(listing(spark, root)).select("s3_key", "status", "error_kind")


def quarantine_documents(spark: SparkSession, root: str) -> DataFrame:
    """Publish the catalog with its error list beside it; return the document errors."""
    out = scratch_path(spark, "catalog")
    build_and_publish(spark, root, out, with_extents=False)
    _, errors, _ = published.read_published(spark, out)
    return errors.filter(F.col("error_kind") != "geometry")


def ingest_report(spark: SparkSession, root: str) -> DataFrame:
    table = documents(spark, root, [])
    outcome = F.when(F.col("status") == "error", F.lit("error")).otherwise(F.lit("record"))
    return R.ingest_report(table.select("s3_key", outcome.alias("outcome")))


def document_versions(spark: SparkSession, root: str) -> DataFrame:
    return R.document_versions(listing(spark, root))


def alias_usage_report(spark: SparkSession, root: str) -> DataFrame:
    return R.alias_usage(metadata.object_documents(listing(spark, root)))


# ---------------------------------------------------------------- derived fields

def _records(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return C.record_documents(documents(spark, root, list(columns))).select("s3_key", *columns)


def derive_identity(spark: SparkSession, root: str) -> DataFrame:
    return _records(spark, root, "tier", "site", "s3_prefix", "base_id")


def disambiguate_ids(spark: SparkSession, root: str) -> DataFrame:
    return catalog(spark, root, []).select("s3_key", "id", "feature_id", "rank")


def derive_event_dates(spark: SparkSession, root: str) -> DataFrame:
    return _records(spark, root, "date_of_flood", "date_ymd", "event_ts")


def derive_return_periods(spark: SparkSession, root: str) -> DataFrame:
    synthetic = _records(spark, root, "tier", "return_period").filter(F.col("tier") == C.SYNTHETIC_TIER)
    return synthetic.select("s3_key", "return_period")


def derive_asset_links(spark: SparkSession, root: str) -> DataFrame:
    return _records(spark, root, "json_url", "tif_url", "gpkg_url")


def derive_locations(spark: SparkSession, root: str) -> DataFrame:
    return _records(spark, root, "centroid", "bbox")


def resolve_descriptive_fields(spark: SparkSession, root: str) -> DataFrame:
    return _records(
        spark, root, "file_name", "state", "basin", "source", "access_rights", "quality", "resolution_m", "resolution_raw"
    )


def resolve_huc_codes(spark: SparkSession, root: str) -> DataFrame:
    return _records(spark, root, *[k.lower() for k in fl.HUC_KEYS])


def resolve_references(spark: SparkSession, root: str) -> DataFrame:
    return _records(spark, root, "references")


def duplicate_id_report(spark: SparkSession, root: str) -> DataFrame:
    return R.duplicate_id_report(_records(spark, root, "base_id"))


# ---------------------------------------------------------------- map page

def filter_catalog(spark: SparkSession, root: str) -> DataFrame:
    return selection(catalog(spark, root, SELECTION_FIELDS)).select("id", "s3_key", "tier")


def records_table(spark: SparkSession, root: str) -> DataFrame:
    return P.records_table(catalog(spark, root, TABLE_FIELDS)).drop("id")


PAGE = 3


def page_records(spark: SparkSession, root: str) -> DataFrame:
    table = P.records_table(catalog(spark, root, TABLE_FIELDS))
    return P.page_records(table, PAGE).select("position", "s3_key", "date_key", "date", "state", "platform", "pages")


def browse_catalog(spark: SparkSession, root: str) -> DataFrame:
    table = P.records_table(selection(catalog(spark, root, SELECTION_FIELDS + TABLE_FIELDS)))
    return P.page_records(table, 0).select(
        "position", "id", "s3_key", "date_key", "date", "river_basin", "platform", "pages"
    )


def record_details(spark: SparkSession, root: str) -> DataFrame:
    return P.record_details(catalog(spark, root, DETAIL_FIELDS))


def marker_points(spark: SparkSession, root: str) -> DataFrame:
    return P.marker_points(catalog(spark, root, ["tier", "centroid"]))


CLUSTER_ZOOM = 6


def cluster_markers(spark: SparkSession, root: str) -> DataFrame:
    return P.cluster_markers(marker_points(spark, root), CLUSTER_ZOOM)


def catalog_facets(spark: SparkSession, root: str) -> DataFrame:
    return P.catalog_facets(catalog(spark, root, SELECTION_FIELDS), FACET_TODAY)


def selection_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    return P.selection_fingerprint(selection(catalog(spark, root, SELECTION_FIELDS)))


def legend_tiers(spark: SparkSession, root: str) -> DataFrame:
    return P.legend_tiers(selection(catalog(spark, root, SELECTION_FIELDS)))


def site_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.site_summary(catalog(spark, root, SELECTION_FIELDS))


def maps_by_huc8(spark: SparkSession, root: str) -> DataFrame:
    return R.maps_by_huc8(catalog(spark, root, ["huc8", "tier", "date_ymd"]))


def return_periods_by_huc8(spark: SparkSession, root: str) -> DataFrame:
    return R.return_periods_by_huc8(catalog(spark, root, ["huc8", "tier", "return_period"]))


# ---------------------------------------------------------------- inventory

def list_metadata_objects(spark: SparkSession, root: str) -> DataFrame:
    objects = read_table(spark, root, "bucket_objects")
    key = F.col("key")
    return objects.filter(key.startswith(CATALOG_PREFIX) & metadata.is_metadata_key(key)).select(
        "key", "size", R.key_tier_folder(key, CATALOG_PREFIX).alias("tier_folder")
    )


# ---------------------------------------------------------------- wide dialect

def build_wide_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The wide dialect of the catalog (geometry, description and data type kept)."""
    from floodlake.operators import wide

    recs, _ = wide.build(listing(spark, root))
    return recs


def wide_catalog_dates(spark: SparkSession, root: str) -> DataFrame:
    from floodlake.operators import wide

    recs, _ = wide.build(listing(spark, root))
    return recs.select("s3_key", "date_raw", "date_ymd")


def metadata_changes(spark: SparkSession, root: str) -> DataFrame:
    """Which fields changed between successive versions of each metadata document."""
    return changes.metadata_changes(listing(spark, root))


def flood_events(spark: SparkSession, root: str) -> DataFrame:
    """The flood event that each dated map belongs to."""
    return events.flood_events(catalog(spark, root, ["date_ymd", "bbox"]))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Plain SQL over the input tables (registered as views under their names) that states
# what some of the jobs above return; the tests compare the jobs with it.

LISTING_HISTORY_SQL = """
SELECT s3_key,
       count(*) AS listings,
       count(DISTINCT (last_modified, etag)) AS versions,
       min(last_modified) AS first_modified,
       max(last_modified) AS last_modified,
       count(*) FILTER (WHERE listed_at > last_modified + INTERVAL 30 DAY) AS late_listings
FROM fim_docs
WHERE ends_with(lower(s3_key), '_metadata.json')
GROUP BY s3_key
"""

CHANGED_KEYS_SQL = """
WITH m AS (SELECT * FROM fim_docs WHERE ends_with(lower(s3_key), '_metadata.json')),
now_v AS (
  SELECT s3_key, last_modified, etag,
         row_number() OVER (PARTITION BY s3_key ORDER BY last_modified DESC, etag DESC) AS rn
  FROM m),
then_v AS (
  SELECT s3_key, last_modified, etag,
         row_number() OVER (PARTITION BY s3_key ORDER BY last_modified DESC, etag DESC) AS rn
  FROM m WHERE listed_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00')
SELECT n.s3_key,
       CASE WHEN t.s3_key IS NULL THEN 'insert' ELSE 'update' END AS action,
       n.last_modified, n.etag
FROM (SELECT * FROM now_v WHERE rn = 1) n
LEFT JOIN (SELECT * FROM then_v WHERE rn = 1) t USING (s3_key)
WHERE t.s3_key IS NULL OR t.last_modified <> n.last_modified OR t.etag <> n.etag
"""

METADATA_OBJECTS_SQL = """
SELECT key, size,
       CASE WHEN len(string_split(substr(key, 14), '/')) >= 3
            THEN string_split(substr(key, 14), '/')[1] END AS tier_folder
FROM bucket_objects
WHERE starts_with(key, 'FIM_Database/') AND ends_with(lower(key), '_metadata.json')
"""
