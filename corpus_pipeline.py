"""The text corpus from raw documents to token ids, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that the one before it kept.
Its result is written as Parquet under the folder in ``spark.checkpoint.dir`` and read
again, so a lost executor costs no more than the current stage.

Documents may lack an id or share one.  So the first stage numbers its rows, the number is
written with them, and later stages join their decisions back by it.  A null text counts as
an empty one, and equal documents are kept apart only by the number.  Other columns pass
through unchanged, whatever their names; only those that begin with ``corpus_`` are taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from floodlake.llm import exact_dedup, mixing, pieces, quality, similarity
from floodlake.session import cut_lineage, read_table

LEAST_QUALITY = 0.7
ROW = "corpus_row"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a stored unique number per row; without one from an earlier stage, written here."""
    return docs if ROW in docs.columns else cut_lineage(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def one_of_each(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """One row of each ``group`` in ``groups``: that with the smallest id, or any if none has one."""
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    first = docs.select("doc_id", ROW).join(groups, ROW).groupBy("group").agg(F.min(order).alias("first"))
    return docs.join(first.select(f"first.{ROW}"), ROW, "left_semi").select(docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = read_table(spark, sf_dir, "labels")
    model = quality.fit_quality(docs, labels.where(~quality.held_out()))
    # The score travels with the row, so the texts are not shuffled for a join.
    return quality.keep_scored(docs, model, LEAST_QUALITY).withColumn(ROW, F.monotonically_increasing_id())


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.first_of_equal_texts(numbered(docs), tie_col=ROW)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    docs = numbered(docs)
    return one_of_each(docs, similarity.near_duplicates(docs, ROW).select(ROW, F.col("component_id").alias("group")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix of all sources: each document as often as the mix takes it."""
    docs = numbered(docs)
    # The draw goes by document id, so that it does not depend on how the rows were numbered.
    draw = F.coalesce("doc_id", F.col(ROW).cast(docs.schema["doc_id"].dataType))
    drawn = docs.select(ROW, "source", "text", draw.alias("draw"))
    times = F.sequence(F.lit(1), F.col("copies").cast("int")).alias("corpus_copies")
    copies = mixing.mix_sources(drawn, ROW, draw_col="draw").where("copies > 0").select(ROW, times)
    kept = [c for c in docs.columns if c != ROW]
    return docs.join(copies, ROW).select(*kept, F.explode("corpus_copies").alias("corpus_copy")).select(kept)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's SentencePiece ids."""
    return pieces.encode_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
