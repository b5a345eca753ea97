"""Near duplicates: documents whose sets of word shingles have a Jaccard similarity of 0.8 or more.

All shingles stand in one global order, rare ones first.  Two similar sets must share some
of their first shingles, which tells whom a document may resemble.  To test a pair, the
order is cut into fragments: overlaps are counted fragment by fragment and summed per pair.

Only the connected groups are wanted, so a pair is not tested once its documents are known
to be connected.  First each document is tested against one other, the likeliest original
of those it resembles.  This joins large groups of copies without listing their
pairs.  The last round tests every pair that is still apart and shares enough of its first
shingles to be similar.  So no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from floodlake.operators.components import connected
from floodlake.session import cut_lineage, prepare, read_table

WIDTH = 5
PERCENT = 80
SHARED = 6  # so many of their first shingles similar sets have in common, if they have as many
FRAGMENTS = 4
HUB_ROUNDS = 1
COUNTERS = 1 << 20  # shingle frequencies are counted by the first 20 bits of the hash
SLICE = 1 << 12
FILTER_BITS = 1 << 23

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
IS_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
BYTE_CODES = np.random.default_rng(5).integers(1, 2**64, 256, np.uint64)
FACTOR = 0x9E3779B97F4A7C15
POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(kind: str, n: int) -> np.ndarray:
    """The first ``n`` powers of FACTOR, or of its inverse, modulo 2**64."""
    if len(POWERS[kind]) < n:
        step = FACTOR if kind == "up" else pow(FACTOR, -1, 2**64)
        steps = np.full(2 * n, step, np.uint64)
        steps[0] = 1
        POWERS[kind] = np.cumprod(steps)
    return POWERS[kind][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(raw: bytes, width: int = WIDTH) -> np.ndarray:
    """Sorted 64-bit hashes of the text's distinct shingles of ``width`` words.

    A text with fewer words has its whole sequence as one shingle; one without words none.
    Each word's hash is a difference of running sums over the bytes, so no word is cut out.
    """
    text = np.frombuffer(raw.translate(LOWER), np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], IS_SPACE[text], [True]])))
    if not len(edges):
        return np.zeros(0, np.uint64)
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(BYTE_CODES[text] * powers("up", len(text)), out=sums[1:])
    words = mixed((sums[ends] - sums[starts]) * powers("down", len(text))[starts])
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total = mixed(total + words[i : len(words) - width + 1 + i])
    return np.unique(total)


def survey(texts: DataFrame) -> DataFrame:
    """Per row its id, the size of its set and two hashes of the set; and how often shingles occur.

    Each task also counts the shingles of its texts by the first bits of their hash.  It
    returns this table, of a fixed size, in slices: rows with ``slice`` and ``counts`` only.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            sets = [shingle_set(raw) for raw in batch.column(1).to_pylist()]
            for x in sets:
                np.add.at(total, (x >> np.uint64(44)).astype(np.int64), 1)
            yield rows(
                batch.column(0),
                pa.array(map(len, sets), pa.int64()),
                pa.array([int(x.sum().view(np.int64)) for x in sets], pa.int64()),
                pa.array([int(mixed(x).sum().view(np.int64)) for x in sets], pa.int64()),
                pa.nulls(len(sets), pa.int32()),
                pa.nulls(len(sets), pa.binary()),
            )
        parts = [total[i : i + SLICE].astype("<i4").tobytes() for i in range(0, COUNTERS, SLICE)]
        empty = [pa.nulls(len(parts), kind) for kind in (id_type, pa.int64(), pa.int64(), pa.int64())]
        yield rows(*empty, pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary()))

    def rows(*columns: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(list(columns), ["id", "n", "h1", "h2", "slice", "counts"])

    id_type = to_arrow_type(texts.schema["id"].dataType)
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(read, f"id {kind}, n long, h1 long, h2 long, slice int, counts binary")


def frequencies(slices: DataFrame) -> np.ndarray:
    """The tables of all tasks, added up slice by slice."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, raw in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                totals[number] = totals.get(number, 0) + np.frombuffer(raw, "<i4").astype("<i8")
        if totals:
            yield pa.RecordBatch.from_pydict({
                "slice": pa.array(totals, pa.int32()), "counts": [x.tobytes() for x in totals.values()],
            })

    table = np.zeros(COUNTERS, np.int64)
    for row in slices.repartition("slice").mapInArrow(add, "slice int, counts binary").collect():  # COUNTERS numbers, whatever the input's size
        table[row["slice"] * SLICE : (row["slice"] + 1) * SLICE] = np.frombuffer(row["counts"], "<i8")
    return table


def frequency_levels(counts: np.ndarray) -> np.ndarray:
    """0 for shingles that may well be rare, more for those whose counter stands out.

    A counter holds many shingles, so it says only by how much it exceeds the others.
    """
    usual = np.median(counts)
    excess = np.maximum(counts - usual, 0) / max(1.0, np.sqrt(usual))
    return np.minimum(np.where(excess > 3, 4 * np.log2(np.maximum(excess, 1)), 0), 127).astype(np.uint64)


def ordered_keys(hashes: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The shingles as numbers in the global order: by frequency level, then by hash."""
    return np.sort((levels[hashes >> np.uint64(44)] << np.uint64(56)) | (hashes >> np.uint64(8))).astype(np.int64)


def fragment_bounds(counts: np.ndarray, levels: np.ndarray, fragments: int) -> np.ndarray:
    """Where to cut the global order so that each fragment holds as many shingles."""
    loads = np.bincount(levels.astype(np.int64), counts, 128)
    ends = np.concatenate([[0], np.cumsum(loads)])
    wanted = ends[-1] * np.arange(1, fragments) / fragments
    level = np.minimum(np.searchsorted(ends, wanted, "right") - 1, 127)
    share = (wanted - ends[level]) / np.maximum(loads[level], 1)
    return (level.astype(np.int64) << 56) + (np.minimum(share, 0.999999) * 2**56).astype(np.int64)


def needed(n: int | Column) -> int | Column:
    """The least overlap of a set of ``n`` shingles with a similar one."""
    if isinstance(n, Column):
        return F.ceil(PERCENT * n / 100)
    return (PERCENT * n + 99) // 100


def first_shingles(texts: DataFrame, levels: np.ndarray) -> DataFrame:
    """The first shingles of each text's set, with a hash of the whole set as ``h1``.

    Without all but ``SHARED`` of the overlap that it needs, a set still has this many
    shingles, so a similar one shares at least ``SHARED`` of them.  Each task lists an equal
    set once, so the copies of a text send no more rows than there are tasks.
    """
    shared = texts.sparkSession.sparkContext.broadcast(levels)

    def first(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            names, parts = [], []
            for raw in batch.column(1).to_pylist():
                hashes = shingle_set(raw)
                name = int(hashes.sum().view(np.int64))
                if len(hashes) and name not in seen:
                    seen.add(name)
                    keys = ordered_keys(hashes, shared.value)
                    parts.append(keys[: len(keys) - max(0, needed(len(keys)) - SHARED)])
                    names.append(np.full(len(parts[-1]), name))
            if parts:
                yield pa.RecordBatch.from_pydict({"key": np.concatenate(parts), "h1": np.concatenate(names)})

    return texts.mapInArrow(first, "key long, h1 long")


def segments(texts: DataFrame, wanted: DataFrame, levels: np.ndarray, bounds: np.ndarray) -> DataFrame:
    """The sets of the ``wanted`` ids, cut into fragments of the global order.

    The texts are read again and filtered by a table of bits of fixed size.  An id outside
    ``wanted`` may pass it, which costs a little work and changes nothing.
    """
    bit = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 32).cast("int"))
    words = wanted.select(F.floor(bit / 32).cast("int").alias("word"), mark.alias("bit"))
    table = np.zeros(FILTER_BITS // 32, np.int64)
    for row in words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas().itertuples():
        table[row.word] = row.bits
    shared = texts.sparkSession.sparkContext.broadcast((table, levels, bounds))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, levels, bounds = shared.value
        each = len(bounds) + 1
        for batch in batches:
            bits = batch.column(2).to_numpy()
            batch = batch.filter(pa.array((table[bits // 32] >> (bits % 32)) & 1 == 1))
            keys = [ordered_keys(shingle_set(raw), levels) for raw in batch.column(1).to_pylist()]
            if keys:
                sizes = np.concatenate([np.diff([0, *np.searchsorted(k, bounds), len(k)]) for k in keys])
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(np.concatenate(keys)))
                ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(keys)), each)))
                numbers = pa.array(np.tile(np.arange(each, dtype=np.int32), len(keys)))
                whole = pa.RecordBatch.from_arrays([ids, numbers, lists], ["id", "fragment", "keys"])
                yield whole.filter(pa.array(sizes > 0))

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.withColumn("bit", bit).mapInArrow(cut, f"id {id_type}, fragment int, keys array<long>")


def linked(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b, na, nb) that are similar: partial overlaps, summed per pair."""
    left = parts.select(F.col("id").alias("a"), "fragment", F.col("keys").alias("ka"))
    # Many documents are tested against few others, whose sets alone travel to them.
    others = parts.join(pairs.select(F.col("b").alias("id")).distinct(), "id", "left_semi")
    right = others.select(F.col("id").alias("b"), "fragment", F.col("keys").alias("kb"))
    overlaps = left.join(pairs, "a").join(right, ["b", "fragment"]).select(
        "a", "b", "na", "nb", "fragment", F.size(F.array_intersect("ka", "kb")).alias("both")
    )
    # A repeated row repeats its fragments, so each fragment counts once.
    each = overlaps.groupBy("a", "b", "na", "nb", "fragment").agg(F.max("both").alias("both"))
    total = each.groupBy("a", "b", "na", "nb").agg(F.sum("both").alias("both"))
    return total.where(100 * F.col("both") >= PERCENT * (F.col("na") + F.col("nb") - F.col("both"))).select("a", "b")


def least_common(x: Column, y: Column) -> Column:
    """How many of their first shingles similar sets of ``x`` and ``y`` shingles share at least.

    Of the set whose first shingles end earlier in the order, those that the other has too
    are also among the other's first ones; all but the rest of the set must be.
    """
    overlap = F.ceil(PERCENT * (x + y) / (100 + PERCENT))
    return overlap - F.greatest(F.lit(0), needed(F.greatest(x, y)) - SHARED)


def similar_length(x: str, y: str) -> Column:
    return (100 * F.col(x) >= PERCENT * F.col(y)) & (100 * F.col(y) >= PERCENT * F.col(x))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, ``n_shingles``, and ``component_id``.

    Words are compared without regard to A-Z case.  A component is all documents that
    links connect, named by its smallest id.  A null text counts as empty; texts without
    words are linked with nothing.  A row without an id takes part only as a copy of
    others.  Rows that repeat an id should repeat its text.  Other columns are not read.
    """
    prepare(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.encode(F.coalesce(text_col, F.lit("")), "UTF-8").alias("raw"))
    surveyed = cut_lineage(survey(texts), "survey")
    counts = frequencies(surveyed.where("slice IS NOT NULL").select("slice", "counts"))
    signed = surveyed.where("slice IS NULL").select("id", "n", "h1", "h2")
    levels = frequency_levels(counts)

    # Equal sets are one node, named by its smallest id.
    classes = cut_lineage(signed.where("n > 0").groupBy("n", "h1", "h2").agg(F.min("id").alias("node")), "classes")
    group = Window.partitionBy("key")
    shared = first_shingles(texts, levels).select("key", "h1", F.min("h1").over(group).alias("lo"), F.max("h1").over(group).alias("hi"))
    shared = cut_lineage(shared.where("lo < hi").select("key", "h1"), "shared").distinct()
    shared = cut_lineage(shared.join(classes.select("h1", F.col("node").alias("id"), "n"), "h1").select("key", "id", "n"), "shared")
    # Documents that share much with many others are likely the originals of their group.
    several = shared.groupBy("key").agg(F.count(F.lit(1)).alias("docs"))
    weights = shared.join(several, "key").groupBy("id", "n").agg(F.sum("docs").alias("weight"), F.count(F.lit(1)).alias("common"))
    weights = cut_lineage(weights.where(F.col("common") >= F.least(F.lit(SHARED), needed(F.col("n")))).drop("n"), "weights")
    shared = cut_lineage(shared.join(weights, "id"), "shared")
    parts = cut_lineage(segments(texts, weights, levels, fragment_bounds(counts, levels, FRAGMENTS)), "segments")

    tested = components = None

    def test(pairs: DataFrame) -> None:
        """Test pairs (a, b, na, nb) that no earlier round has tested, and join what is linked."""
        nonlocal tested, components
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = cut_lineage(pairs, "pairs")
        new = cut_lineage(linked(pairs, parts), "links")
        tested = pairs.select("a", "b") if tested is None else tested.unionByName(pairs.select("a", "b"))
        if components is None or not new.isEmpty():
            # Earlier components stand for their links.
            known = components and components.select(F.col("id").alias("a"), F.col("component").alias("b"))
            components = connected(new.unionByName(known) if known else new)

    def placed(rows: DataFrame) -> DataFrame:
        if components is None:
            return rows.withColumn("c", F.col("id"))
        return rows.join(components, "id", "left").withColumn("c", F.coalesce("component", "id")).drop("component")

    for step in range(HUB_ROUNDS):
        rows = placed(shared)
        order = F.col("weight") if step == 0 else F.xxhash64("id", F.lit(step))
        hubs = rows.groupBy("key").agg(F.min("c").alias("lo"), F.max("c").alias("hi"), F.max(F.struct(order, "id", "n", "common", "c")).alias("hub"))
        hubs = hubs.where("lo < hi").select("key", F.col("hub.id").alias("b"), F.col("hub.n").alias("nb"), F.col("hub.common").alias("common_b"), F.col("hub.c").alias("cb"))
        enough = F.least("common", "common_b") >= least_common(F.col("n"), F.col("nb"))
        met = rows.join(hubs, "key").where((F.col("c") != F.col("cb")) & similar_length("n", "nb") & enough)
        # Each document is tested against the one hub that it shares most first shingles with.
        both = met.groupBy("id", "n", "b", "nb").agg(F.count(F.lit(1)).alias("both"))
        best = both.groupBy("id", "n").agg(F.max(F.struct("both", "b", "nb")).alias("hub"))
        test(best.select(F.col("id").alias("a"), "hub.b", F.col("n").alias("na"), "hub.nb"))

    rows = placed(shared)
    apart = rows.groupBy("key").agg(F.min("c").alias("lo"), F.max("c").alias("hi"), F.count(F.lit(1)).alias("docs")).where("lo < hi")
    rows = rows.join(apart.select("key", "docs"), "key")
    # Each document's shingles from the rarest on.  At the first that a pair shares, enough of both lists must be left.
    own = Window.partitionBy("id")
    left = F.count(F.lit(1)).over(own) - F.row_number().over(own.orderBy("docs", "key")) + 1
    rows = cut_lineage(rows.select("key", "id", "n", "c", left.alias("left")), "apart")
    others = rows.select("key", F.col("id").alias("b"), F.col("n").alias("nb"), F.col("c").alias("cb"), F.col("left").alias("left_b"))
    enough = F.least("left", "left_b") >= least_common(F.col("n"), F.col("nb"))
    met = rows.join(others, "key").where((F.col("c") < F.col("cb")) & similar_length("n", "nb") & enough)
    test(met.select(F.col("id").alias("a"), "b", F.col("n").alias("na"), "nb").distinct())

    named = classes.join(components.withColumnRenamed("id", "node"), "node", "left").select(
        "n", "h1", "h2", F.coalesce("component", "node").alias("component_id")
    )
    return signed.select("id", "n", "h1", "h2").join(named, ["n", "h1", "h2"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))
