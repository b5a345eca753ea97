"""What changed between successive versions of each metadata document."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from floodlake.sources.metadata import metadata_listing, parse_documents


def same(a: object, b: object) -> bool:
    """Whether two JSON values are equal; 10 and 10.0 are, true and 1 are not."""
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(same(a[k], b[k]) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(same, a, b))
    return isinstance(a, bool) == isinstance(b, bool) and a == b


def shown(value: object) -> str:
    """A string as it is, any other value as JSON text."""
    text = value if isinstance(value, str) else json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    return text.encode("utf-8", "replace").decode()  # half a character pair cannot be stored


def differences(old: dict, new: dict) -> Iterator[tuple[str, str, str | None, str | None]]:
    """Field, kind of change, old and new value of every top-level field that differs."""
    for field in sorted(old.keys() | new.keys()):
        if field not in old:
            yield shown(field), "added", None, shown(new[field])
        elif field not in new:
            yield shown(field), "removed", shown(old[field]), None
        elif not same(old[field], new[field]):
            yield shown(field), "changed", shown(old[field]), shown(new[field])


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, found = [], []
        for row, (old, new) in enumerate(zip(batch.column(3).to_pylist(), batch.column(4).to_pylist(), strict=True)):
            changes = list(differences(json.loads(old), json.loads(new)))
            rows += [row] * len(changes)
            found += changes
        columns = zip(*found, strict=True) if found else [[]] * 4
        version = [batch.column(c).take(pa.array(rows, pa.int32())) for c in range(3)]
        names = ["s3_key", "last_modified", "etag", "field", "change", "old_value", "new_value"]
        yield pa.RecordBatch.from_arrays([*version, *(pa.array(c, pa.string()) for c in columns)], names)


def metadata_changes(listing: DataFrame) -> DataFrame:
    """One row per version and top-level field that differs from the version before.

    A version is a distinct ``last_modified`` and ``etag`` of a key.  Repeated listings are
    one version; if their texts differ, the greatest counts.  Versions that are no JSON
    object, even after the usual repairs, are skipped.
    """
    versions = metadata_listing(listing).groupBy("s3_key", "last_modified", "etag").agg(F.max("raw").alias("raw"))
    # Most keys have one version and need no parsing.
    history = Window.partitionBy("s3_key")
    several = versions.withColumn("versions", F.count(F.lit(1)).over(history)).where("versions > 1").drop("versions")
    objects = parse_documents(several).where("status != 'error'").select("s3_key", "last_modified", "etag", "text")
    before = F.lag("text").over(history.orderBy("last_modified", "etag"))
    pairs = objects.select("s3_key", "last_modified", "etag", before.alias("old"), F.col("text").alias("new")).where("old IS NOT NULL AND old != new")
    schema = "s3_key string, last_modified timestamp, etag string, field string, change string, old_value string, new_value string"
    return pairs.mapInArrow(_compare, schema)
