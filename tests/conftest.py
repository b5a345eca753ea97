import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from floodlake.session import prepare

LISTING_SCHEMA = "s3_key string, raw string, size bigint, last_modified timestamp, etag string, listed_at timestamp"


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    prepare(session)
    yield session


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def listing(spark, docs):
    """A listing table from ``(key, raw)`` or ``(key, raw, modified_day, etag)`` tuples."""
    rows = []
    for i, d in enumerate(docs):
        key, raw = d[0], d[1]
        day = d[2] if len(d) > 2 else 1
        etag = d[3] if len(d) > 3 else f"e{i:04d}"
        modified = dt.datetime(2020, 1, 1) + dt.timedelta(days=day)
        rows.append((key, raw, len(raw.encode("utf-8")) if raw is not None else 0, modified, etag, modified))
    return spark.createDataFrame(rows, LISTING_SCHEMA)
