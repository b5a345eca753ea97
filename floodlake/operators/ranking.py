"""Numbering rows within groups without sending a whole group to one task.

A plain ``row_number() OVER (PARTITION BY g ORDER BY k)`` sorts each group inside one
task, so a group holding a third of the data becomes a third of the job on one core.
Here rows are range-partitioned on ``(g, k)`` instead: a hot group spreads over many
partitions.  Each partition numbers its slice locally, and a small table of per-slice
counts (at most one row per group per partition) supplies each slice's offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def number_within_groups(
    df: DataFrame, group: str, order: str, out: str = "rank", partitions: int | None = None
) -> DataFrame:
    """Add ``out``: 1-based position of each row inside its ``group`` by ascending ``order``.

    ``order`` must be unique within a group (ties would get arbitrary but distinct
    numbers).  Only ``(group, order)`` pairs take part in the range shuffle; the result
    is joined back to ``df`` on those two columns.
    """
    n = partitions or _partitions(df)
    pairs = df.select(group, order)
    # An explicit partition count keeps adaptive execution from coalescing this
    # exchange, and both branches below read the same exchange, so partition ids
    # mean the same slice in both.
    sliced = pairs.repartitionByRange(n, group, order).withColumn("_slice", F.spark_partition_id())
    local = sliced.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_slice", group).orderBy(order))
    )
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sliced.groupBy("_slice", group)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .drop("_n")
    )
    numbered = local.join(offsets, ["_slice", group]).select(
        group, order, (F.col("_local") + F.col("_offset")).cast("int").alias(out)
    )
    return df.join(numbered, [group, order])
