"""Prepare a document corpus for training: filter, deduplicate, decontaminate, mask and pack.

``run`` applies ``STAGES`` in order to ``documents.parquet`` in a folder. Each stage is a function of
(spark, docs, folder); its result is written to the shared checkpoint folder and read again as the
next one's ``docs``, so a lost executor never costs more than one stage. All stages
but the last return the columns they got. NULL and repeated ids are ordinary rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import decontamination, jobs, near_duplicates, personal_data, quality
from marketlens.llm.files import written
from marketlens.llm.text import small_batches


def _whole(docs: DataFrame) -> DataFrame:
    """Each row as one column ``doc`` beside its text, so that no column can clash with an operator's."""
    small_batches(docs.sparkSession)
    return docs.select(F.struct("*").alias("doc"), "text")


def _rewritten(found: DataFrame, changed: Column, text: Column) -> DataFrame:
    """The documents with the new text, and its length, where it changed."""
    doc = F.col("doc").withField("text", text)
    if "n_chars" in found.schema["doc"].dataType.names:
        doc = doc.withField("n_chars", F.length(text).cast(found.schema["doc"].dataType["n_chars"].dataType))
    return found.select(F.when(changed, doc).otherwise(F.col("doc")).alias("doc")).select("doc.*")


def filter_quality(spark: SparkSession, docs: DataFrame, src_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves; NULL and empty texts go too."""
    return quality.quality_verdicts(_whole(docs), id_col="doc").where("kept").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, src_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 percent of its five-word runs."""
    small_batches(spark)
    rows = written(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered")
    found = near_duplicates.near_duplicates(rows.select(F.struct("doc.doc_id", "row").alias("id"), "doc.text"), id_col="id")
    return rows.join(found.where("not kept").select("id.row"), "row", "left_anti").select("doc.*")


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, src_dir: str) -> DataFrame:
    """Cut benchmark passages out of contaminated documents; what has no text left goes."""
    items = spark.read.parquet(f"{src_dir}/benchmark.parquet")
    found = decontamination.contamination(_whole(docs), items, id_col="doc")
    return _rewritten(found.where(r"not contaminated or clean_text rlike '\\S'"), F.col("contaminated"), F.col("clean_text"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, src_dir: str) -> DataFrame:
    """Replace each piece of personal data by its kind in square brackets."""
    found = personal_data.personal_spans(_whole(docs))
    return _rewritten(found, F.size("spans") > 0, personal_data.masked("text", "spans"))


def pack_sequences(spark: SparkSession, docs: DataFrame, src_dir: str) -> DataFrame:
    """Where the tokens of each document lie in training sequences."""
    small_batches(spark)
    return jobs.packed(docs)


STAGES = [
    ("filter_quality", filter_quality),
    ("drop_near_duplicates", drop_near_duplicates),
    ("remove_benchmark_passages", remove_benchmark_passages),
    ("mask_personal_data", mask_personal_data),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, src_dir: str) -> DataFrame:
    """All stages over the documents of ``src_dir``; returns the packing table."""
    docs = spark.read.parquet(f"{src_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, src_dir), name)
    return docs
