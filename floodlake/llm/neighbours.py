"""Nearest neighbours of embeddings by cross-polytope hashing.

A table of the index rotates all vectors at random (sign flips and Hadamard transforms)
and puts each into the bucket of its nearest signed axis.  A query looks into several
buckets per table, the likeliest first, and measures its exact distance to all that it
finds there.

How many buckets a query must look into depends on the data.  It is found beforehand from
a bounded sample of queries whose true neighbours are known from a comparison with every
vector, so that ``RECALL`` of these are found.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from floodlake.llm.vectors import common_length, matrix, usable
from floodlake.session import prepare, read_table

TABLES = 4
RECALL = 0.97
SAMPLE = 256  # queries that the number of buckets is fitted on
BLOCK = 512  # vectors of one bucket that are compared at once
BUCKET_ROWS = 1 << 16  # above this many vectors per axis, buckets are pairs of axes of two rotations
SEED = 11


class CrossPolytope:
    """The hash functions of all tables for vectors of one length."""

    def __init__(self, length: int, rotations: int, tables: int = TABLES):
        self.length = length
        self.size = 1 << max(0, math.ceil(math.log2(length)))
        self.tables, self.rotations = tables, rotations
        self.buckets = (2 * self.size) ** rotations
        self.signs = np.random.default_rng(SEED).choice([-1.0, 1.0], (tables, rotations, 3, self.size))

    def rotated(self, unit: np.ndarray, table: int, rotation: int) -> np.ndarray:
        """Three rounds of sign flips and Walsh-Hadamard transforms."""
        x = np.zeros((len(unit), self.size))
        x[:, : self.length] = unit
        for signs in self.signs[table, rotation]:
            x = x * signs
            half = 1
            while half < self.size:
                x = x.reshape(len(unit), -1, 2, half)
                x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], 2)
                half *= 2
            x = x.reshape(len(unit), self.size) / math.sqrt(self.size)
        return x

    def misfits(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Per vector and bucket, how much worse the bucket fits than the vector's own (0)."""
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        total = np.zeros((len(vectors), 1))
        for rotation in range(self.rotations):
            x = self.rotated(unit, table, rotation)
            fit = np.concatenate([x, -x], 1)
            worse = (fit.max(1, keepdims=True) - fit) ** 2
            total = (total[:, :, None] + worse[:, None, :]).reshape(len(vectors), -1)
        return total

    def own(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """The bucket of each vector."""
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        bucket = np.zeros(len(vectors), np.int64)
        for rotation in range(self.rotations):
            x = self.rotated(unit, table, rotation)
            bucket = bucket * 2 * self.size + np.concatenate([x, -x], 1).argmax(1)
        return bucket


def nearest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, int, float]]:
    """The ``k`` nearest of ``vectors`` to each query: query number, vector number, distance.

    Matrix products only choose whom to measure: all within their rounding error of the
    k-th place.  Those are measured exactly, and ties go to the smaller id.
    """
    squares = (vectors**2).sum(1)
    for start in range(0, len(queries), 64):
        part = queries[start : start + 64]
        own = (part**2).sum(1)[:, None]
        rough = own - 2 * part @ vectors.T + squares
        slack = 1e-12 * (own[:, 0] + squares.max(initial=0))
        rough[query_ids[start : start + 64, None] == ids] = np.inf
        last = min(k, len(ids)) - 1
        limits = np.partition(rough, last, axis=1)[:, last] + 2 * slack
        for row, limit in enumerate(limits):
            found = np.flatnonzero((rough[row] <= limit) & (rough[row] < np.inf))
            exact = np.sqrt(((vectors[found] - part[row]) ** 2).sum(1))
            for i in np.lexsort((ids[found], exact))[:k]:
                yield start + row, int(found[i]), float(exact[i])


def true_neighbours(rows: DataFrame, ids: np.ndarray, sample: np.ndarray, k: int) -> list[tuple[int, np.ndarray]]:
    """The true neighbours of the sample by comparison with all rows: sample number and vector."""
    length = sample.shape[1]
    shared = rows.sparkSession.sparkContext.broadcast((ids, sample))  # SAMPLE vectors at most

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sample = shared.value
        for batch in batches:
            found = list(nearest(sample, ids, matrix(batch.column(1), length), batch.column(0).to_numpy(), k))
            queries, places, distances = zip(*found, strict=True) if found else ((), (), ())
            places = pa.array(places, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(queries, pa.int32()), batch.column(0).take(places), batch.column(1).take(places), pa.array(distances, pa.float64())],
                ["query", "id", "vector", "distance"],
            )

    kind = rows.schema["vector"].dataType.simpleString()
    near = rows.mapInArrow(compare, f"query int, id long, vector {kind}, distance double")
    best = near.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy("distance", "id")))
    return [(r["query"], np.array(r["vector"])) for r in best.where(F.col("place") <= k).select("query", "vector").collect()]


def fitted_probes(rows: DataFrame, queries: DataFrame, hashes: CrossPolytope, k: int, recall: float) -> int:
    """In how many buckets per table a query finds ``recall`` of its true neighbours."""
    sample = queries.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toPandas()
    if sample.empty:
        return 1
    vectors = np.stack(sample["vector"]).astype(float)
    pairs = true_neighbours(rows, sample["id"].to_numpy(), vectors, k)
    if not pairs:
        return 1
    numbers, found = np.array([q for q, _ in pairs]), np.stack([v for _, v in pairs])
    ranks = np.full(len(pairs), hashes.buckets)
    for table in range(hashes.tables):
        own = hashes.own(found, table)
        for at in range(0, len(pairs), 256):
            misfits = hashes.misfits(vectors[numbers[at : at + 256]], table)
            wanted = np.take_along_axis(misfits, own[at : at + 256, None], 1)
            ranks[at : at + 256] = np.minimum(ranks[at : at + 256], (misfits <= wanted).sum(1))
    return int(np.sort(ranks)[math.ceil(recall * len(ranks)) - 1])


def bucket_sizes(rows: DataFrame, hashes: CrossPolytope) -> np.ndarray:
    """How many vectors each bucket of each table holds."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(hashes.tables * hashes.buckets, np.int64)
        for batch in batches:
            vectors = matrix(batch.column(0), hashes.length)
            for table in range(hashes.tables):
                np.add.at(total, table * hashes.buckets + hashes.own(vectors, table), 1)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": filled, "size": total[filled]})

    sizes = np.zeros(hashes.tables * hashes.buckets, np.int64)
    counts = rows.select("vector").mapInArrow(count, "bucket long, size long").groupBy("bucket").agg(F.sum("size").alias("size"))
    for r in counts.collect():  # one number per bucket, whatever the number of rows
        sizes[r["bucket"]] = r["size"]
    return sizes


def placed(rows: DataFrame, hashes: CrossPolytope, blocks: np.ndarray, probes: int | None) -> DataFrame:
    """Each row once per bucket that it belongs to, or that it must look into if ``probes`` is given.

    A bucket is cut into blocks; a vector goes to one of them, a query to all.
    """

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                vectors = matrix(part.column(1), hashes.length)
                for table in range(hashes.tables):
                    if probes is None:
                        taken, buckets = np.arange(len(vectors)), table * hashes.buckets + hashes.own(vectors, table)
                        block = part.column(2).to_numpy() % blocks[buckets]
                    else:
                        misfits = hashes.misfits(vectors, table)
                        chosen = np.argpartition(misfits, min(probes, hashes.buckets) - 1, axis=1)[:, :probes]
                        buckets = table * hashes.buckets + chosen.ravel()
                        taken = np.repeat(np.repeat(np.arange(len(vectors)), chosen.shape[1]), blocks[buckets])
                        block = np.concatenate([np.arange(n) for n in blocks[buckets]])
                        buckets = np.repeat(buckets, blocks[buckets])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(buckets), pa.array(block.astype(np.int64)), part.column(0).take(pa.array(taken)), part.column(1).take(pa.array(taken))],
                        ["bucket", "block", "id", "vector"],
                    )

    kind = rows.schema["vector"].dataType.simpleString()
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 40)).alias("draw")
    return rows.select("id", "vector", draw).mapInArrow(place, f"bucket long, block long, id long, vector {kind}")


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    recall: float = RECALL,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """The ``k`` nearest vectors to each query: ``query_id``, ``rank`` from 1, the vector's id, ``score``.

    ``score`` is the Euclidean distance of the original vectors.  A query's own id is no
    candidate; ties go to the smaller id.  With fewer candidates a query gets them all.

    Vectors that are null, zero, or hold null or non-finite entries take no part, and nor
    do those of another length than most, nor rows without an id.  Rows that repeat an id
    count as one, with the nearest of their vectors.  Ids are whole numbers.  Other columns
    are not read.
    """
    spark = prepare(vectors.sparkSession)

    def clean(table: DataFrame) -> DataFrame:
        rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
        return rows.where(F.col("id").isNotNull() & usable("vector") & F.exists("vector", lambda x: x != 0))

    rows, asked = clean(vectors), clean(queries)
    length = common_length(rows, "vector")
    if not length:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double").withColumnRenamed("vec_id", id_col)
    rows, asked = rows.where(F.size("vector") == length), asked.where(F.size("vector") == length)
    hashes = CrossPolytope(length, 1)
    if rows.count() > bucket_rows * hashes.buckets:
        hashes = CrossPolytope(length, 2)
    probes = fitted_probes(rows, asked, hashes, k, recall)
    blocks = -(-bucket_sizes(rows, hashes) // BLOCK)

    # Blocks of vectors meet blocks of queries, so no task holds a whole bucket.
    key = ["bucket", "block"]
    packed = placed(rows, hashes, blocks, None).groupBy(key).agg(F.collect_list(F.struct("id", "vector")).alias("those"))
    part = F.pmod(F.xxhash64("id"), F.lit(max(1, -(-asked.count() // BLOCK)))).alias("part")
    looking = placed(asked, hashes, blocks, probes).groupBy(*key, part).agg(F.collect_list(F.struct("id", "vector")).alias("these"))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for these, those in zip(batch.column(0), batch.column(1), strict=True):
                ids, near = (x.values.field("id").to_numpy() for x in (these, those))
                left, right = (matrix(x.values.field("vector"), length) for x in (these, those))
                found = list(nearest(left, ids, right, near, k))
                if found:
                    q, v, distance = (np.array(x) for x in zip(*found, strict=True))
                    yield pa.RecordBatch.from_pydict({"query_id": ids[q], "near": near[v], "score": distance})

    met = looking.join(packed, key).select("these", "those")
    found = met.mapInArrow(compare, "query_id long, near long, score double")
    # The same neighbour may turn up in several tables.
    each = found.groupBy("query_id", "near").agg(F.min("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy("score", "near")
    ranked = each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("near").alias(id_col), "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest others of every hundredth embedding."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where(F.col("vec_id") % 100 == 0))
