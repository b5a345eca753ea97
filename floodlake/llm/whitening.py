"""Whitening of embeddings: uncorrelated components of variance one.

The covariance comes from variances alone.  For two dimensions i and j,

    var(i + j) = var(i) + var(j) + 2 cov(i, j)

so the sums of squares of every dimension and of every sum of two dimensions give all of
it.  Entries are whole numbers, hence these sums are exact in any order and however the
rows are spread.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from floodlake.llm.vectors import common_length, matrix, usable
from floodlake.session import prepare, read_table

COMPONENTS = 32
SCALE = 64
OFFSET = 1_000_000
SAFE = 1 << 20  # whole numbers below this have squares that sum up safely in 64 bits over one batch


def whole_numbers(vectors: pa.Array, length: int) -> np.ndarray:
    """The entries as whole numbers: ``floor(SCALE * entry) + OFFSET``."""
    return np.floor(SCALE * matrix(vectors, length)).astype(np.int64) + OFFSET


def exact_sums(vectors: DataFrame, length: int, centre: np.ndarray | None) -> dict[tuple[int, int], int]:
    """Sums over all rows, keyed by dimension pairs.

    Without ``centre``, (i, i) holds the sum of dimension i.  With it, (i, i) holds the sum
    of squares of the centred dimension i, and (i, j) that of the sum of dimensions i and j.
    """

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length, length), object)
        for batch in batches:
            x = whole_numbers(batch.column(0), length)
            if centre is None:
                total[np.diag_indices(length)] += x.sum(0).astype(object)
                continue
            x = x - centre
            if np.abs(x).max(initial=0) >= SAFE:
                x = x.astype(object)
            total[np.diag_indices(length)] += (x**2).sum(0).astype(object)
            for i in range(length - 1):
                total[i, i + 1 :] += ((x[:, i, None] + x[:, i + 1 :]) ** 2).sum(0).astype(object)
        i, j = np.triu_indices(length) if centre is not None else np.diag_indices(length)
        sums = [str(v) for v in total[i, j]]
        yield pa.RecordBatch.from_pydict({"i": pa.array(i, pa.int32()), "j": pa.array(j, pa.int32()), "total": sums})

    parts = vectors.mapInArrow(add, "i int, j int, total string")
    sums = parts.groupBy("i", "j").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    return {(r["i"], r["j"]): int(r["total"]) for r in sums.collect()}  # at most one number per pair of dimensions


def covariance(n: int, offsets: np.ndarray, squares: dict[tuple[int, int], int]) -> np.ndarray:
    """The covariance matrix from exact sums: ``offsets`` of the centred dimensions, ``squares`` as above."""
    length = len(offsets)
    # n * n * variance of a dimension, or of a sum of two, as a whole number.
    spread = {(i, j): n * total - int(offsets[i] + (offsets[j] if i != j else 0)) ** 2 for (i, j), total in squares.items()}
    result = np.zeros((length, length))
    for (i, j), value in spread.items():
        twice = 2 * value if i == j else value - spread[i, i] - spread[j, j]
        result[i, j] = result[j, i] = twice / (2 * n * n)
    return result


def whiten(
    embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS
) -> DataFrame:
    """One row per vector and component, of the ``components`` with the largest variance.

    ``n`` is the number of vectors, ``deviation`` the squared distance of the row's whole
    numbers from their mean, times n squared, ``whitened`` the row's value on the component,
    ``explained`` the component's share of all variance, and ``identity_error`` how far the
    covariance of all whitened values is from the identity at most, as measured on them.

    Vectors that are null, empty, or hold null or non-finite entries take no part, and nor
    do those of another length than most.  Rows may repeat and lack an id; each counts.  A
    component without variance has null in ``whitened``.  An empty table gives no rows.
    """
    prepare(embeddings.sparkSession)
    rows = embeddings.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(usable("vector"))
    length = common_length(rows, "vector")
    id_type = embeddings.schema[id_col].dataType.simpleString()
    schema = (
        f"id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    if not length:
        return embeddings.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    rows = rows.where(F.size("vector") == length)
    n = rows.count()
    vectors = rows.select("vector")
    sums = [v for _, v in sorted(exact_sums(vectors, length, None).items())]
    centre = np.array([s // n for s in sums])
    offsets = np.array([s % n for s in sums], object)
    values, axes = np.linalg.eigh(covariance(n, offsets, exact_sums(vectors, length, centre)))
    kept = np.argsort(-values, kind="stable")[:components]
    varied = values[kept] > values.max() * length * np.finfo(float).eps
    scales = np.where(varied, 1 / np.sqrt(np.where(varied, values[kept], 1)), np.nan)
    explained = values[kept] / max(values.sum(), np.finfo(float).tiny)
    mean_rest = (offsets / n).astype(float)

    def project(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        centred = whole_numbers(vectors, length) - centre
        return centred, (centred - mean_rest) @ axes[:, kept] * scales

    def gram(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column of ones sums the values themselves.
        total = np.zeros((len(kept) + 1, len(kept) + 1))
        for batch in batches:
            _, white = project(batch.column(0))
            white = np.column_stack([white, np.ones(len(white))])
            total += white.T @ white
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_pydict({"i": pa.array(i.ravel(), pa.int32()), "j": pa.array(j.ravel(), pa.int32()), "total": total.ravel()})

    measured = np.zeros((len(kept) + 1, len(kept) + 1))
    for r in vectors.mapInArrow(gram, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
        measured[r["i"], r["j"]] = r["total"] / n
    error = measured[:-1, :-1] - np.outer(measured[-1, :-1], measured[-1, :-1]) - np.eye(len(kept))
    identity_error = float(np.abs(error[np.ix_(varied, varied)]).max(initial=0))

    def spell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred, white = project(batch.column(1))
            deviations = []
            for row in centred.tolist():
                deviations.append(sum((n * x - rest) ** 2 for x, rest in zip(row, offsets, strict=True)))
            count, each = len(white), len(kept)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(np.repeat(np.arange(count), each))),
                    pa.array(np.tile(np.arange(1, each + 1, dtype=np.int32), count)),
                    pa.array(np.full(count * each, n)),
                    pa.array(deviations, pa.int64()).take(pa.array(np.repeat(np.arange(count), each))),
                    pa.array(white.ravel(), from_pandas=True),
                    pa.array(np.tile(explained, count)),
                    pa.array(np.full(count * each, identity_error)),
                ],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(spell, schema).withColumnRenamed("id", id_col)


def embedding_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whitened components of every embedding."""
    return whiten(read_table(spark, sf_dir, "embeddings"))
