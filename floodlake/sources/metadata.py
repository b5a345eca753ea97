"""Metadata documents as listed from the object store.

A listing row is one observed version of one object (``s3_key, raw, size, last_modified,
etag, listed_at``).  Listings repeat rows, arrive late and carry several versions per key;
the catalog is built from each key's current version only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floodlake.functions import json_text

METADATA_SUFFIX = "_metadata.json"


def is_metadata_key(key) -> F.Column:
    """Keys ending ``_metadata.json`` compared without case."""
    key = F.col(key) if isinstance(key, str) else key
    return F.lower(key).endswith(METADATA_SUFFIX)


def metadata_listing(listing: DataFrame) -> DataFrame:
    """Only the rows whose key names a metadata document."""
    return listing.filter(is_metadata_key("s3_key"))


def current_versions(listing: DataFrame) -> DataFrame:
    """Each metadata key's current version: greatest ``last_modified``, then ``etag``.

    A rank-1 window lets Catalyst insert a per-partition group limit before the shuffle,
    so repeated listings and old versions are dropped map-side and each key moves once.
    """
    order = Window.partitionBy("s3_key").orderBy(F.col("last_modified").desc(), F.col("etag").desc())
    return (
        metadata_listing(listing)
        .withColumn("_version_rank", F.row_number().over(order))
        .filter(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def parse_documents(current: DataFrame) -> DataFrame:
    """Classify each document and keep the text and value that the catalog reads.

    Adds ``status`` ('valid', 'repaired' or 'error'), ``error_kind`` ('syntax',
    'not_object' or null), ``text`` (the original or repaired text of a JSON object),
    ``doc`` (its parsed VARIANT) and ``failed_text`` (the repaired text of a document
    that still fails, for error messages).  The repair chain runs only
    for documents that are not strict JSON.
    """
    raw = F.col("raw")
    strict = json_text.strict_value(raw)
    with_strict = current.withColumn("_strict", strict)
    fixed_text = json_text.repaired(raw)
    staged = with_strict.withColumn(
        "_fixed_text", F.when(F.col("_strict").isNull() | ~json_text.is_object_text(raw), fixed_text)
    )
    staged = staged.withColumn(
        "_fixed", F.when(F.col("_fixed_text").isNotNull(), json_text.strict_value(F.col("_fixed_text")))
    )
    raw_ok = F.col("_strict").isNotNull() & json_text.is_object_text(raw)
    fixed_ok = F.col("_fixed").isNotNull() & json_text.is_object_text(F.col("_fixed_text"))
    return (
        staged.withColumn(
            "status",
            F.when(raw_ok, F.lit("valid")).when(fixed_ok, F.lit("repaired")).otherwise(F.lit("error")),
        )
        .withColumn(
            "error_kind",
            F.when(
                ~raw_ok & ~fixed_ok,
                F.when(F.col("_fixed").isNull(), F.lit("syntax")).otherwise(F.lit("not_object")),
            ),
        )
        .withColumn("text", F.when(raw_ok, raw).when(fixed_ok, F.col("_fixed_text")))
        .withColumn("failed_text", F.when(~raw_ok & ~fixed_ok, F.col("_fixed_text")))
        .withColumn(
            "doc", F.when(raw_ok, F.col("_strict")).when(fixed_ok, F.col("_fixed"))
        )
        .drop("_strict", "_fixed_text", "_fixed")
    )


def parsed_current_documents(listing: DataFrame) -> DataFrame:
    """Current version of every metadata key with its parse outcome."""
    return parse_documents(current_versions(listing))


def object_documents(listing: DataFrame) -> DataFrame:
    """Current documents that are JSON objects (strictly or after repair)."""
    return parsed_current_documents(listing).filter(F.col("status") != "error")


def _syntax_position(texts):
    """Message, line and column of the first syntax error in each text (1-based)."""
    import json as _json

    import pandas as pd

    messages, lines, columns = [], [], []
    for text in texts:
        if text is None:
            messages.append("document text is missing")
            lines.append(None)
            columns.append(None)
            continue
        try:
            _json.loads(text)
        except _json.JSONDecodeError as err:
            messages.append(f"Bad JSON: {err.msg} (line {err.lineno}, col {err.colno})")
            lines.append(err.lineno)
            columns.append(err.colno)
            continue
        except RecursionError:
            messages.append("Bad JSON: nesting too deep")
            lines.append(None)
            columns.append(None)
            continue
        messages.append("Bad JSON: not strict JSON (a value is out of range or malformed)")
        lines.append(None)
        columns.append(None)
    return pd.DataFrame(
        {"message": messages, "line": pd.array(lines, dtype="Int32"), "column": pd.array(columns, dtype="Int32")}
    )


_position_udf = F.pandas_udf(
    _syntax_position,
    T.StructType(
        [
            T.StructField("message", T.StringType()),
            T.StructField("line", T.IntegerType()),
            T.StructField("column", T.IntegerType()),
        ]
    ),
)


def error_rows(parsed: DataFrame) -> DataFrame:
    """The error list: ``s3_key, error_kind, message, line, column`` for failed documents.

    Positions come from Python's JSON reader, run as an Arrow-batched UDF over the
    failed rows only (the filter runs first), on the repaired text that failed.
    """
    failed = parsed.filter(F.col("status") == "error")
    pos = F.when(F.col("error_kind") == "syntax", _position_udf(F.col("failed_text")))
    not_object = F.concat(
        F.lit("Top-level JSON value is not an object: "),
        F.regexp_extract(F.col("failed_text"), r"^\s*(.)", 1),
    )
    staged = failed.select("s3_key", "error_kind", pos.alias("_pos"), not_object.alias("_no"))
    return staged.select(
        "s3_key",
        "error_kind",
        F.coalesce(F.col("_pos.message"), F.col("_no")).alias("message"),
        F.col("_pos.line").alias("line"),
        F.col("_pos.column").alias("column"),
    )


def scan_metadata(spark, root: str) -> DataFrame:
    """List a folder tree of metadata documents as listing rows.

    Reads every file under ``root`` recursively with the ``binaryFile`` source, keeps
    names ending ``_metadata.json`` in any case, and decodes the bytes as UTF-8 with
    invalid sequences replaced.  ``s3_key`` is the path below ``root``; ``etag`` is the
    MD5 of the bytes (as an object store reports for single-part uploads); ``listed_at``
    is the scan time.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.[jJ][sS][oO][nN]")
        .load(root)
    )
    base = root.rstrip("/") + "/"
    rel = F.regexp_replace(F.col("path"), r"^.*?" + _regex_literal(base.split(":", 1)[-1].lstrip("/")), "")
    return (
        files.select(
            rel.alias("s3_key"),
            F.make_valid_utf8(F.col("content").cast("string")).alias("raw"),
            F.col("length").alias("size"),
            F.col("modificationTime").alias("last_modified"),
            F.md5(F.col("content")).alias("etag"),
            F.current_timestamp().alias("listed_at"),
        )
        .filter(is_metadata_key("s3_key"))
    )


def _regex_literal(text: str) -> str:
    return "".join("\\" + c if c in r".^$*+?()[]{}|\\" else c for c in text)
