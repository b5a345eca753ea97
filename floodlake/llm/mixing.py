"""Mixing sources to target weights with the cube method.

Every source has a target in words.  A document's expected number of copies is its
source's target divided by its size: the whole part is taken as it is, and the fraction is
an inclusion probability.  The cube method moves these probabilities to 0 or 1 along
directions that keep both the expected words and the expected documents of a source, until
only a handful of open documents is left to round.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from floodlake.session import cut_lineage, prepare, read_table

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
BLOCK_ROWS = 1000
SETTLED = 1e-9


def word_count(text_col: str) -> Column:
    """The number of words of the whole text; a null text has none."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = TOTAL_SHARE, most: float = MOST_COPIES
) -> DataFrame:
    """Per ``source`` its ``source_size``, number of ``docs`` and ``target``.

    Sources in code-point order, null last, weigh ``weights`` in turn and divide ``share``
    of all words.  A target ends at ``most`` times its source's size, and the excess goes
    to the others by weight: a source is at its limit exactly if the level, words per
    weight, that the remaining sources share is above its own limit per weight.  There is
    one row per source here, never one per document.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place + 1))
    limited = weighed.withColumn("limit", most * F.col("source_size"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (
        share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    ) / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    levels = limited.withColumn("level", level)
    # The first source that stays below its limit fixes the level for itself and all after it.
    free = F.min(F.when(F.col("level") * F.col("weight") < F.col("limit"), F.struct(F.col("limit") / F.col("weight"), F.col("level"))))
    shared = free.over(everything)["level"]
    target = F.least(F.col("limit").cast("double"), F.coalesce(shared * F.col("weight"), F.col("limit").cast("double")))
    return levels.select("source", "source_size", "docs", target.alias("target"))


def settle(size: np.ndarray, chance: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """One flight: moves the chances to 0 or 1 until at most two are left in between.

    Three open documents always have a direction that changes neither the expected number
    of documents nor the expected words; a step goes along it, one way or the other at
    random, until one of them reaches 0 or 1.
    """
    p = chance.copy()
    draws = iter(rng.random(3 * len(p) + 3))
    window: list[int] = []
    for row in range(len(p)):
        if SETTLED < p[row] < 1 - SETTLED:
            window.append(row)
        while len(window) == 3:
            a, b, c = window
            step = (size[b] - size[c], size[c] - size[a], size[a] - size[b])
            if not any(step):
                step = (1.0, -1.0, 0.0)
            up = min((1 - p[i]) / s if s > 0 else -p[i] / s for i, s in zip(window, step, strict=True) if s)
            down = min(p[i] / s if s > 0 else (p[i] - 1) / s for i, s in zip(window, step, strict=True) if s)
            move = up if next(draws) * (up + down) < down else -down
            for i, s in zip(window, step, strict=True):
                p[i] += move * s
            window = [i for i in window if SETTLED < p[i] < 1 - SETTLED]
    return p


def land(size: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Rounds the last open chances so that the words come nearest to what was expected.

    Where rounding alone leaves a gap, single documents change sides while that closes it
    further; this matters for sources of a few documents.
    """
    p = chance.copy()
    still = [i for i in range(len(p)) if SETTLED < p[i] < 1 - SETTLED]
    wanted = sum(size[i] * p[i] for i in still)
    options = ((abs(sum(size[i] for j, i in enumerate(still) if bits >> j & 1) - wanted), bits) for bits in range(1 << len(still)))
    _, best = min(options)
    for j, i in enumerate(still):
        p[i] = best >> j & 1
    p = np.round(p)
    change = np.where(p == 1, -size, size)
    gap = size @ (chance - p)
    while len(p) and abs(gap - change[best := int(np.argmin(abs(gap - change)))]) < abs(gap):
        gap -= change[best]
        p[best], change[best] = 1 - p[best], -change[best]
    return p


def fly(blocks: DataFrame, last: bool) -> DataFrame:
    """A flight inside each ``(source, block)``; the ``last`` one also lands."""

    def flight(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        # The largest first, so that the documents left open are small ones.
        rows = rows.sort_values(["size", "draw", "id"], ascending=[False, True, True], kind="stable")
        size = rows["size"].to_numpy(float)
        p = settle(size, rows["chance"].to_numpy(float), np.random.default_rng(zlib.crc32(repr(key).encode())))
        return rows.assign(chance=land(size, p) if last else p).drop(columns="block")

    kept = blocks.drop("block").schema
    return blocks.groupBy("source", "block").applyInPandas(flight, kept)


def cube_sample(rows: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` (id, draw, source, size, chance) with each chance moved to 0 or 1.

    A source is cut into blocks by a hash of ``draw``, so that a large one spreads over many
    tasks.  Each block leaves at most two rows open; these meet in new, far fewer blocks
    until a source's open rows fit into one block, where they land.  The result depends on
    the rows alone, not on their order or partitions.
    """
    is_open = (F.col("chance") > SETTLED) & (F.col("chance") < 1 - SETTLED)
    done, rest, level = rows.where(~is_open), rows.where(is_open), 0
    while True:
        counts = rest.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
        blocks = F.ceil(F.col("n") / block_rows).cast("long")
        one_each = counts.agg(F.max("n")).first()[0] or 0
        numbered = rest.join(counts.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
        numbered = numbered.withColumn("block", F.pmod(F.xxhash64("draw", F.lit(level)), blocks)).drop("s", "n")
        last = one_each <= block_rows
        flown = cut_lineage(fly(numbered, last), "mix")
        if last:
            return done.unionByName(flown)
        done, rest, level = done.unionByName(flown.where(~is_open)), flown.where(is_open), level + 1


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    share: float = TOTAL_SHARE,
    most: float = MOST_COPIES,
    draw_col: str | None = None,
) -> DataFrame:
    """One row per input row: id, size, source_size, target and how many ``copies`` the mix takes.

    Sizes are words.  Null sources form one source; a null text has no words.  Rows that
    repeat an id are sampled as documents of their own.  The values of ``draw_col``, by default
    the ids, decide which documents are drawn.  Other columns are not read.
    """
    prepare(docs.sparkSession)
    sizes = cut_lineage(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(draw_col or id_col).alias("draw"),
            F.col(source_col).alias("source"),
            word_count(text_col).alias("size"),
        ),
        "sizes",
    )
    targets = cut_lineage(source_targets(sizes, weights, share, most), "targets").withColumnRenamed("source", "s")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rows = sizes.join(targets, F.col("source").eqNullSafe(F.col("s"))).select(
        "id", "draw", "source", "size", "source_size", "target", F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("chance")
    )
    return cube_sample(rows).select(
        F.col("id").alias(id_col),
        "size",
        "source_size",
        "target",
        (F.col("whole") + F.round("chance")).cast("long").alias("copies"),
    )


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    mix = mix_sources(read_table(spark, sf_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
