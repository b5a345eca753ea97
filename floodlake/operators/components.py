"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from floodlake.session import cut_lineage


def connected(links: DataFrame) -> DataFrame:
    """Per id in ``links`` (a, b) the smallest id of its component: ``id, component``.

    Each round points every id to the smallest one near it and links those to each other,
    so paths get shorter by half or more (alternating large and small stars).
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(nearest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        nearest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(nearest, "u")
        stars = small.select("u", F.col("m").alias("v")).unionByName(small.select(F.col("v").alias("u"), F.col("m").alias("v")))
        edges = cut_lineage(stars.where("u != v").distinct(), "stars")
        # Done when each id has one smaller id, which has none itself.
        ends = edges.select(F.col("u").alias("id"), F.lit(1).alias("below"), F.lit(0).alias("above")).unionByName(
            edges.select(F.col("v").alias("id"), F.lit(0).alias("below"), F.lit(1).alias("above"))
        )
        places = ends.groupBy("id").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
        if places.where(F.col("below") + F.col("above") > 1).agg(F.count(F.lit(1))).first()[0] == 0:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
