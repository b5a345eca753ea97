"""How often each place was seen flooded."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from floodlake.functions.shape_arrays import shape_parts
from floodlake.functions.spans import spans
from floodlake.session import spread

CELL_DEG = 0.01


def flooded_spans(floods: DataFrame, size: float = CELL_DEG) -> DataFrame:
    """Runs of grid cells that each flood covers: ``date_ymd, cy, first, last``."""

    def cover(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, parts in enumerate(shape_parts(batch.column(1))):
                row, first, last = spans(parts, 0.0, 0.0, size)
                day = batch.column(0).take(pa.array([i] * len(row), pa.int32()))
                # Rows are counted down from latitude 0, cells of the result up.
                columns = [day, *(pa.array(c, pa.int32()) for c in (-1 - row, first, last))]
                yield pa.RecordBatch.from_arrays(columns, ["date_ymd", "cy", "first", "last"])

    shapes = floods.select("date_ymd", F.col("geometry.parts").alias("parts"))
    return spread(shapes).mapInArrow(cover, "date_ymd date, cy int, first int, last int")


def recurrence(floods: DataFrame, size: float = CELL_DEG) -> DataFrame:
    """Per grid cell the number of floods seen there, their distinct dates, the first and the last.

    ``floods`` has one row per map: ``date_ymd`` and ``geometry`` in lon/lat.  A map floods a
    cell when the cell's centre lies in it.  Undated maps and maps without a shape are left out.
    """
    runs = flooded_spans(floods.where("date_ymd IS NOT NULL AND geometry IS NOT NULL"), size)
    cells = runs.select("cy", "date_ymd", F.explode(F.sequence("first", "last")).alias("cx"))
    # Dates are merged first, both before and after the shuffle, so busy places stay small.
    days = cells.groupBy("cx", "cy", "date_ymd").agg(F.count(F.lit(1)).alias("maps"))
    return days.groupBy("cx", "cy").agg(
        F.sum("maps").alias("maps"),
        F.count(F.lit(1)).alias("flood_dates"),
        F.min("date_ymd").alias("first_date"),
        F.max("date_ymd").alias("last_date"),
    )
