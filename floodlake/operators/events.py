"""Flood events: maps that lie near each other in time and overlap in space, directly or through others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from floodlake.functions.spatial import grid_cells
from floodlake.operators.components import connected
from floodlake.session import cut_lineage

GAP_DAYS = 7
CELL_DEG = 0.25


def boxes_meet() -> Column:
    """Whether the closed boxes ``box`` and ``box_b`` share a point."""
    a, b = F.col("box"), F.col("box_b")
    return (a[0] <= b[2]) & (b[0] <= a[2]) & (a[1] <= b[3]) & (b[1] <= a[3])


def flood_events(maps: DataFrame, gap_days: int = GAP_DAYS, cell: float = CELL_DEG) -> DataFrame:
    """Each dated map's event: ``event_key``, ``maps``, ``first_date`` and ``last_date``.

    ``maps`` has ``s3_key, id, date_ymd, bbox``.  Two maps are linked when their dates differ
    by ``gap_days`` at most and their boxes share a point; an event is all that links
    connect, named by its smallest key.  A map without a box is an event of its own, and
    one without a date gives no row.

    Maps with the same box and date are one node.  All boxes that hold the same grid point
    overlap, so linking each date there to the next one connects a busy place without
    listing its pairs.  Pairs are compared only where maps are still apart after that.
    """
    dated = cut_lineage(maps.where("date_ymd IS NOT NULL").select("s3_key", "id", "date_ymd", "bbox"), "dated-maps")
    nodes = dated.where("bbox IS NOT NULL").groupBy(F.col("bbox").alias("box"), "date_ymd").agg(F.min("s3_key").alias("node"))
    nodes = cut_lineage(nodes.withColumn("day", F.unix_date("date_ymd")), "flood-nodes")

    low, high = (lambda i: F.ceil(F.col("box")[i] / cell)), (lambda i: F.floor(F.col("box")[i] / cell))
    points = nodes.where((low(0) <= high(2)) & (low(1) <= high(3)))
    points = points.select("node", "day", F.explode(F.sequence(low(0), high(2))).alias("gx"), low(1).alias("y0"), high(3).alias("y1"))
    points = points.select("node", "day", "gx", F.explode(F.sequence("y0", "y1")).alias("gy"))
    daily = points.groupBy("gx", "gy", "day").agg(F.min("node").alias("a"))
    same_day = points.join(daily, ["gx", "gy", "day"]).where("node != a").select("a", F.col("node").alias("b"))
    before = Window.partitionBy("gx", "gy").orderBy("day")
    chained = daily.select("a", F.lag("a").over(before).alias("b"), (F.col("day") - F.lag("day").over(before)).alias("gap"))
    links = cut_lineage(same_day.unionByName(chained.where(F.col("gap") <= gap_days).select("a", "b")).distinct(), "flood-links")
    placed = nodes.join(connected(links).withColumnRenamed("id", "node"), "node", "left").withColumn("c", F.coalesce("component", "node"))

    box = F.col("box")
    period = F.floor(F.col("day") / gap_days)
    cells = placed.select("node", "day", "c", "box", period.alias("period"), F.inline(grid_cells(box[0], box[1], box[2], box[3], cell)))
    # Maps of one period, or of it and the next, can be linked; each pair of periods is looked at by itself.
    times = cells.select("*", F.explode(F.array("period", F.col("period") + 1)).alias("time"))
    split = times.groupBy("gx", "gy", "time").agg(F.min("c").alias("lo"), F.max("c").alias("hi")).where("lo < hi").drop("lo", "hi")
    apart = times.join(split, ["gx", "gy", "time"])
    others = apart.select("gx", "gy", "time", F.col("node").alias("b"), F.col("day").alias("day_b"), F.col("c").alias("c_b"), F.col("box").alias("box_b"))
    near = (F.col("c") < F.col("c_b")) & (F.abs(F.col("day") - F.col("day_b")) <= gap_days) & boxes_meet()
    pairs = apart.join(others, ["gx", "gy", "time"]).where(near).select(F.col("node").alias("a"), "b").distinct()
    events = connected(cut_lineage(links.unionByName(pairs), "flood-links"))

    keys = nodes.join(events.withColumnRenamed("id", "node"), "node", "left").select(
        F.col("box").alias("bbox"), "date_ymd", F.coalesce("component", "node").alias("event_key")
    )
    named = dated.join(keys, ["bbox", "date_ymd"], "left").withColumn("event_key", F.coalesce("event_key", "s3_key"))
    named = cut_lineage(named.select("s3_key", "id", "event_key", "date_ymd"), "flood-events")
    spans = named.groupBy("event_key").agg(
        F.count(F.lit(1)).alias("maps"), F.min("date_ymd").alias("first_date"), F.max("date_ymd").alias("last_date")
    )
    return named.join(spans, "event_key").select("s3_key", "id", "event_key", "maps", "first_date", "last_date")
