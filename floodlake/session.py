"""Session helpers shared by every job.

Jobs never create their own session; they receive one.  ``prepare`` applies the few SQL
settings the jobs rely on (UTC time, duplicate JSON keys resolved last-wins) and
``checkpoint_root`` returns the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import Column, DataFrame, SparkSession

# SQL settings the jobs depend on.  Both are runtime settings, so they can be applied
# to a session that someone else configured.
REQUIRED_SQL_CONF = {
    # Metadata documents repeat keys; the last occurrence wins, as in common JSON readers.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Dates in documents and timestamps in tables are UTC.
    "spark.sql.session.timeZone": "UTC",
    # Flood shapes carry up to thousands of vertices; keep Arrow batches small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Arrow-batched functions are pickled by reference to their module, so executors
    need the package.  It is zipped on the driver and shipped with ``addPyFile``,
    Spark's standard way to distribute Python code to every executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    fd, zip_path = tempfile.mkstemp(prefix="floodlake-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zip_path)
    _SHIPPED.add(app)


def prepare(spark: SparkSession) -> SparkSession:
    for key, value in REQUIRED_SQL_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    ship_package(spark)
    return spark


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet`` (a file or a folder of parts)."""
    prepare(spark)
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared, cluster-visible folder for checkpoints and intermediate tables.

    It is read from the session (``spark.checkpoint.dir``, else the context's checkpoint
    folder) and must be one that every executor can reach.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and return the saved copy.

    A written table is computed exactly once (an RDD checkpoint computes its input twice
    unless cached), keeps later jobs short after a lost executor, gives adaptive
    execution real sizes, and stops the optimizer from re-inlining expensive parsing
    into every filter that reads a derived column.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def spread(df: DataFrame, *keys: str | Column) -> DataFrame:
    """``df`` hash-partitioned by ``keys`` over ``spark.sql.shuffle.partitions`` partitions.

    Python-heavy stages (simplification, tile covers, encoding) run one task per
    partition, and a freshly written input can arrive as a single one.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    Each column becomes a scalar subquery: Spark computes the one-row side once as its
    own job and inlines the value, so there is no join at all.
    """
    return df.select("*", *[one_row.select(c).scalar().alias(c) for c in one_row.columns])
