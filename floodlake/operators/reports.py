"""Curator reports over the listing and the catalog.

All are grouped aggregates with a partial (map-side) stage, so a hot site or watershed
is pre-counted in every task before one row per group crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodlake.operators import fields as fl
from floodlake.session import with_scalars
from floodlake.sources import metadata

SYNTHETIC_TIER = "Tier_4"
# A listing is late when it comes more than this long after the version time.
LATE_LISTING = "30 days"


def site_summary(catalog: DataFrame) -> DataFrame:
    """Per site folder: maps, sorted tiers, observed date span, modeled return periods."""
    return catalog.groupBy("site").agg(
        F.count(F.lit(1)).alias("maps"),
        F.array_sort(F.collect_set("tier")).alias("tiers"),
        F.min("date_ymd").alias("first_date"),
        F.max("date_ymd").alias("last_date"),
        F.array_sort(F.collect_set("return_period")).alias("return_periods"),
    )


def maps_by_huc8(catalog: DataFrame) -> DataFrame:
    """Maps and dated maps per watershed (HUC8 as written) and tier."""
    return (
        catalog.filter(F.col("huc8").isNotNull())
        .groupBy("huc8", "tier")
        .agg(F.count(F.lit(1)).alias("maps"), F.count("date_ymd").alias("dated"))
    )


def return_periods_by_huc8(catalog: DataFrame) -> DataFrame:
    """Synthetic return periods available per watershed."""
    return (
        catalog.filter(
            (F.col("tier") == SYNTHETIC_TIER) & F.col("huc8").isNotNull() & F.col("return_period").isNotNull()
        )
        .groupBy("huc8")
        .agg(
            F.array_sort(F.collect_set("return_period")).alias("return_periods"),
            F.count(F.lit(1)).alias("maps"),
        )
    )


def duplicate_id_report(identities: DataFrame) -> DataFrame:
    """Base ids held by two or more records, with their keys in byte order."""
    return (
        identities.groupBy("base_id")
        .agg(F.count(F.lit(1)).alias("holders"), F.array_sort(F.collect_list("s3_key")).alias("s3_keys"))
        .filter(F.col("holders") >= 2)
    )


def document_versions(listing: DataFrame) -> DataFrame:
    """Listing history per metadata key: rows, distinct versions, time span, late rows."""
    late = F.col("listed_at") > F.col("last_modified") + F.expr(f"INTERVAL {LATE_LISTING}")
    return (
        metadata.metadata_listing(listing)
        .groupBy("s3_key")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count_distinct("last_modified", "etag").alias("versions"),
            F.min("last_modified").alias("first_modified"),
            F.max("last_modified").alias("last_modified"),
            F.count_if(late).alias("late_listings"),
        )
    )


def alias_usage(docs: DataFrame) -> DataFrame:
    """Which spelling of each aliased field wins, counted over documents.

    ``docs`` holds parsed documents (``doc`` VARIANT).  Each document contributes one
    (field, spelling) pair per field that it has; the pairs are counted with a partial
    aggregate.
    """
    f = fl.Fields()
    pairs = F.array(
        *[
            F.struct(F.lit(field).alias("field"), f.first_key(keys).alias("spelling"))
            for field, keys in fl.ALIASED_FIELDS.items()
        ]
    )
    return (
        docs.select(F.inline(pairs))
        .filter(F.col("spelling").isNotNull())
        .groupBy("field", "spelling")
        .agg(F.count(F.lit(1)).alias("documents"))
    )


def ingest_report(outcomes: DataFrame, limit: int = 50) -> DataFrame:
    """Record and error counts, the first ``limit`` error keys and how many more failed.

    ``outcomes`` has ``s3_key`` and ``outcome`` ('record' or 'error').  The first keys
    are a top-k (bounded per-partition heap), not a sort of every error.
    """
    counts = outcomes.agg(
        F.count_if(F.col("outcome") == "record").alias("record_count"),
        F.count_if(F.col("outcome") == "error").alias("error_count"),
    )
    first = (
        outcomes.filter(F.col("outcome") == "error")
        .select("s3_key")
        .orderBy("s3_key")
        .limit(limit)
        .agg(F.array_sort(F.collect_list("s3_key")).alias("first_errors"))
    )
    joined = with_scalars(counts, first)
    first_errors = F.coalesce(F.col("first_errors"), F.array().cast("array<string>"))
    return joined.select(
        "record_count",
        "error_count",
        first_errors.alias("first_errors"),
        F.greatest(F.lit(0), F.col("error_count") - F.size(first_errors)).cast("bigint").alias("remaining"),
    )


def key_tier_folder(key: Column, prefix: str) -> Column:
    """Segment right after ``prefix`` when at least three segments follow it, else null."""
    rest = F.split(F.substring(key, len(prefix) + 1, 1 << 30), "/")
    return F.when(F.size(rest) >= 3, F.get(rest, 0))
