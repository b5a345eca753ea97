"""Incremental catalog refresh: which metadata keys changed since a snapshot.

A key's current version is its greatest ``(last_modified, etag)``.  Both the snapshot's
and today's current version come out of one grouped aggregate (``max`` over a struct
compares field by field), so repeated listings and late arrivals of old versions fold
away in the partial aggregate, and no window or join is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodlake.sources import metadata


def changed_keys(listing: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """``s3_key, action, last_modified, etag`` for keys new or changed after ``cutoff``."""
    version = F.struct("last_modified", "etag")
    per_key = (
        metadata.metadata_listing(listing)
        .groupBy("s3_key")
        .agg(
            F.max(version).alias("now"),
            F.max(F.when(F.col("listed_at") <= F.lit(cutoff), version)).alias("then"),
        )
    )
    action = F.when(F.col("then").isNull(), F.lit("insert")).when(
        (F.col("then.last_modified") != F.col("now.last_modified")) | (F.col("then.etag") != F.col("now.etag")),
        F.lit("update"),
    )
    return per_key.select(
        "s3_key", action.alias("action"), F.col("now.last_modified").alias("last_modified"), F.col("now.etag").alias("etag")
    ).filter(F.col("action").isNotNull())
