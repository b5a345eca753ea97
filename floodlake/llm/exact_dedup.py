"""Exact duplicates: groups of equal texts, of which the row with the smallest id stays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from floodlake.session import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: str | Column) -> Column:
    """The text with each run of white space as one space; null as empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(column, F.lit("")), WHITE_SPACE, " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, the id that stays, the group's size, and the text's SHA-256.

    Rows are grouped by the 128-bit hash of the normalised text.  The text itself is part
    of the grouping key, so the aggregation compares bytes inside each hash group and a
    collision makes two groups.  Copies are merged before the shuffle, so a text that a
    third of all rows share sends one row per task.

    A null text counts as empty.  Rows without an id never stay while a row with one
    exists.  Rows that repeat the kept id and text are all marked as kept.  Other columns
    are not read.
    """
    text = docs.select(F.col(id_col).alias("id"), normalised(text_col).alias("text"))
    groups = (
        text.groupBy(F.md5("text").alias("hash"), "text")
        .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    # Two texts of one hash group differ in the second digest, which takes each row to its own group.
    rows = text.select("id", F.md5("text").alias("hash"), F.sha2("text", 256).alias("text_sha256"))
    return rows.join(groups, ["hash", "text_sha256"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def first_of_equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tie_col: str | None = None) -> DataFrame:
    """The rows of ``docs`` that stay: one of each group of equal texts, with all its columns.

    That is the row with the smallest id, then the smallest ``tie_col``; rows without an id
    come last.  The row travels with its text, so texts are shuffled once.
    """
    same = normalised(text_col)
    order = [F.col(c) for c in (id_col, tie_col) if c]
    # A text that is already normal is not sent twice.
    row = F.struct(*[F.when(F.col(c) == same, F.lit(None)).otherwise(F.col(c)).alias(c) if c == text_col else F.col(c) for c in docs.columns],
                   (F.col(text_col) == same).alias("whole"))
    first = docs.groupBy(F.md5(same).alias("hash"), same.alias("same")).agg(
        F.min_by(row, F.struct(F.col(id_col).isNull().alias("unnamed"), *order)).alias("row")
    )
    text = F.when(F.col("row.whole"), F.col("same")).otherwise(F.col("row")[text_col])
    return first.select(*[text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])


def document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document, the document that stays of those with the same text."""
    return exact_duplicates(read_table(spark, sf_dir, "documents"))


# The same result in SQL, one row per document.
DOCUMENT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id,
       min(doc_id) OVER (PARTITION BY text) AS keep_id,
       count(*) OVER (PARTITION BY text) AS group_size,
       doc_id = min(doc_id) OVER (PARTITION BY text) AS kept,
       sha256(text) AS text_sha256
FROM texts
"""
