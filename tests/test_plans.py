"""Physical plan shapes: the catalog stays in the JVM and spatial joins are equi-joins."""

import os
import re

from floodlake.operators import catalog as C
from floodlake.plans import catalog as cat
from floodlake.session import read_table

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")
PAIRWISE = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_the_watershed_report_neither_parses_nor_writes_shapes(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    written = cat.documents(spark, root, ["huc8", "tier", "date_ymd"])
    assert written.columns == ["s3_key", "status", "huc8", "tier", "date_ymd"]
    records = C.document_records(read_table(spark, root, "fim_docs")).select("s3_key", "status", "huc8", "tier", "date_ymd")
    assert "coordinates" not in plan(records)
    assert "coordinates" in plan(C.document_records(read_table(spark, root, "fim_docs")).select("geometry"))
