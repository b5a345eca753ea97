"""Catalog derivation: identity, event dates, return periods, links, numbering.

Each function is a projection over parsed documents (see ``sources.metadata``) and the
resolved fields (see ``operators.fields``).  ``catalog_records`` composes them into the
published catalog table with one shuffle for the version pick and one for id numbering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodlake.operators import fields as fl
from floodlake.operators.ranking import number_within_groups
from floodlake.session import cut_lineage
from floodlake.sources import metadata

# Bucket the demo catalog links point at.
DEFAULT_BUCKET = "flood-maps-demo"
# Return periods (years) used in design standards for synthetic (Tier_4) maps.
KNOWN_RETURN_PERIODS = [2, 5, 10, 25, 50, 100, 200, 500, 1000]
SYNTHETIC_TIER = "Tier_4"
UNKNOWN_TIER = "Unknown_Tier"
UNKNOWN_SITE = "Unknown_Site"

_EIGHT_DIGITS = r"(?<![0-9])([0-9]{8})(?![0-9])"


# ---------------------------------------------------------------- identity

def tier_of_key(key: Column) -> Column:
    """Tier from the first key segment starting 'tier' (any case), normalised to Tier_<d>."""
    segment = F.get(F.filter(F.split(key, "/"), lambda s: F.lower(s).startswith("tier")), 0)
    digit = F.regexp_extract(segment, r"(?iU)^\s*tier[_\s-]*([0-9])(?!\w)", 1)
    return (
        F.when(segment.isNull(), F.lit(UNKNOWN_TIER))
        .when(digit != "", F.concat(F.lit("Tier_"), digit))
        .otherwise(segment)
    )


def site_of_key(key: Column) -> Column:
    parts = F.split(key, "/")
    return F.when(F.size(parts) >= 2, F.element_at(parts, -2)).otherwise(F.lit(UNKNOWN_SITE))


def folder_of_key(key: Column) -> Column:
    """The key without its last segment and slash ('' when there is no slash)."""
    return F.regexp_extract(key, r"(?s)^(.*)/[^/]*$", 1)


def last_segment(key: Column) -> Column:
    return F.element_at(F.split(key, "/"), -1)


def strip_extension(name: Column) -> Column:
    """The name without what follows its last dot; a dot at the start stays."""
    return F.regexp_replace(name, r"(?<=[^/])\.[^./]*$", "")


def stem(name: Column) -> Column:
    """Text before the last dot of the name's last path segment."""
    return strip_extension(last_segment(name))


def base_id(tier: Column, site: Column, file_name: Column, key: Column) -> Column:
    source = F.when(file_name.isNull() | (file_name == ""), key).otherwise(file_name)
    return F.concat_ws("/", tier, site, stem(source))


# ---------------------------------------------------------------- dates

def eight_digit_date(text: Column) -> Column:
    """First run of exactly eight ASCII digits read as YYYYMMDD; null when invalid."""
    run = F.regexp_extract(text, _EIGHT_DIGITS, 1)
    d = F.try_to_date(F.nullif(run, F.lit("")), "yyyyMMdd")
    return F.when(F.year(d) >= 1, d)


def date_stamp(d: Column) -> Column:
    return F.date_format(d, "yyyyMMdd").cast("int")


# ---------------------------------------------------------------- return periods

def _try_cast(value: Column, to: str) -> Column:
    return value.try_cast(to)


def _known(value: Column) -> Column:
    return value.isin(KNOWN_RETURN_PERIODS)


def return_period(tier: Column, rp_text: Column, file_name: Column, key: Column) -> Column:
    """Return period in years of a synthetic map: field, then file name, then key."""
    from_field = F.when(
        ~rp_text.rlike("[0-9]{8}"),
        _try_cast(F.nullif(F.regexp_extract(rp_text, "([0-9]{2,4})", 1), F.lit("")), "int"),
    )
    tokens = F.split(strip_extension(file_name), "[_-]")
    hits = F.filter(
        tokens, lambda t: t.rlike("^[0-9]+$") & _known(_try_cast(t, "decimal(38,0)"))
    )
    from_name = F.when(
        file_name.isNotNull() & (file_name != ""), _try_cast(F.get(hits, 0), "decimal(38,0)").cast("int")
    )
    key_run = _try_cast(F.nullif(F.regexp_extract(key, "/BLE_([0-9]{2,4})_", 1), F.lit("")), "int")
    from_key = F.when(_known(key_run), key_run)
    return F.when(tier == SYNTHETIC_TIER, F.coalesce(from_field, from_name, from_key))


# ---------------------------------------------------------------- links

def object_url(bucket: str, key: Column) -> Column:
    return F.concat(F.lit(f"https://{bucket}.s3.amazonaws.com/"), key)


def aoi_name(file_name: Column) -> Column:
    """``<stem>_AOI.gpkg``: a final _BM, _FIM or _MASK (any case) becomes _AOI."""
    base = strip_extension(file_name)
    swapped = F.when(
        base.rlike(r"(?i)_(BM|FIM|MASK)$"), F.regexp_replace(base, r"(?i)_(BM|FIM|MASK)$", "_AOI")
    ).otherwise(F.concat(base, F.lit("_AOI")))
    return F.concat(swapped, F.lit(".gpkg"))


def asset_keys(key: Column, file_name: Column) -> tuple[Column, Column]:
    """(raster key, AOI key) in the record's folder; null without a file name."""
    folder = folder_of_key(key)
    has_name = file_name.isNotNull() & (file_name != "")
    tif = F.when(has_name, F.concat(folder, F.lit("/"), file_name))
    gpkg = F.when(has_name, F.concat(folder, F.lit("/"), aoi_name(file_name)))
    return tif, gpkg


# ---------------------------------------------------------------- assembly

def document_records(listing: DataFrame, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Every derived column of every current document, before id numbering.

    Documents that fail to parse keep their ``status``/``error_kind`` and get null
    fields.  Lazy: prefer ``document_table``, which materialises this once.
    """
    docs = fl.with_texts(metadata.parsed_current_documents(listing))
    f = fl.Fields()
    key = F.col("s3_key")
    tier = tier_of_key(key)
    staged = docs.select(
        "s3_key",
        "last_modified",
        "etag",
        "status",
        "error_kind",
        "failed_text",
        "doc",
        "_texts",
        tier.alias("tier"),
        site_of_key(key).alias("site"),
        folder_of_key(key).alias("s3_prefix"),
        f.first_text(fl.DATE_KEYS).alias("date_of_flood"),
        f.first_text(fl.RETURN_PERIOD_KEYS).alias("_rp_text"),
        fl.geometry_parts_column(f),
        fl.geometry_type_column(f),
    )
    staged = fl.with_geometry(staged)
    t = F.col("tier")
    desc = fl.descriptive_columns(f, t)
    staged = staged.select("*", *desc, *fl.huc_columns(f), fl.references_column(f), *fl.location_columns(f))
    file_name = F.col("file_name")
    d = F.when(t != SYNTHETIC_TIER, eight_digit_date(F.col("date_of_flood")))
    tif, gpkg = asset_keys(key, file_name)
    return staged.select(
        "*",
        base_id(t, F.col("site"), file_name, key).alias("base_id"),
        d.alias("date_ymd"),
        date_stamp(d).alias("event_ts"),
        return_period(t, F.col("_rp_text"), file_name, key).alias("return_period"),
        object_url(bucket, key).alias("json_url"),
        object_url(bucket, tif).alias("tif_url"),
        object_url(bucket, gpkg).alias("gpkg_url"),
        tif.alias("tif_key"),
        gpkg.alias("gpkg_key"),
    ).drop("_rp_text")


def document_table(listing: DataFrame, bucket: str = DEFAULT_BUCKET, columns: list[str] | None = None) -> DataFrame:
    """``document_records`` for every current document, written once and read back.

    JSON parsing is the costliest step of every catalog job; materialising its result
    means filters on derived columns never re-run it.  With ``columns``, only these,
    ``s3_key`` and ``status`` are derived and written, so a job that needs no flood
    shape neither parses nor stores one.
    """
    records = document_records(listing, bucket).drop("doc", "_texts")
    if columns is not None:
        records = records.select(*dict.fromkeys(["s3_key", "status", *columns]))
    return cut_lineage(records, "documents")


def record_documents(table: DataFrame) -> DataFrame:
    """The rows of a document table that became catalog records."""
    return table.filter(F.col("status") != "error")


def disambiguate(records: DataFrame) -> DataFrame:
    """Number records sharing a base id in key order: the k-th (k >= 2) gets ``base__k``."""
    ranked = number_within_groups(records, "base_id", "s3_key", "rank")
    id_col = F.when(F.col("rank") == 1, F.col("base_id")).otherwise(
        F.concat(F.col("base_id"), F.lit("__"), F.col("rank").cast("string"))
    )
    return ranked.withColumn("id", id_col)


CATALOG_COLUMNS = [
    "id", "feature_id", "site_id", "tier", "site", "date_ymd", "date_of_flood", "json_url", "s3_prefix",
    "tif_url", "gpkg_url", "geom_version", "resolution_m", "state", "basin", "source", "access_rights",
    "quality", "huc2", "huc4", "huc6", "huc8", "huc10", "huc12", "centroid", "file_name", "references",
    "s3_key", "return_period", "event_ts", "bbox", "resolution_raw",
]


def repeated_fields() -> dict[str, Column]:
    """Published fields that say again what a numbered record already has, or never vary."""
    return {"feature_id": F.col("id"), "site_id": F.col("site"), "geom_version": F.lit(1)}


def catalog_records(listing: DataFrame, bucket: str = DEFAULT_BUCKET, keep_geometry: bool = True) -> DataFrame:
    """The catalog: one row per parseable current metadata document, with a unique id.

    Extra working columns (``base_id``, ``rank``, ``geometry``, ``tif_key``, ``gpkg_key``)
    are kept for downstream jobs; ``publishable`` selects the published columns.
    """
    return catalog_from_documents(document_table(listing, bucket), keep_geometry)


def catalog_from_documents(table: DataFrame, keep_geometry: bool = True) -> DataFrame:
    """Number the records of a materialised document table into the catalog."""
    recs = disambiguate(record_documents(table).drop("failed_text", "error_kind"))
    recs = recs.withColumns(repeated_fields())
    if not keep_geometry:
        recs = recs.drop("geometry")
    return recs


def publishable(catalog: DataFrame) -> DataFrame:
    return catalog.select(*CATALOG_COLUMNS)
