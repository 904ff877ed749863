"""Ready-made jobs over the corpus tables: each reads its whole table in ``src_dir``.

Tokenizer files are looked up in the folder that ``TOKENIZER_DIR`` names;
executors need them at the same path.
"""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm import alignment, clusters, decontamination, near_duplicates, packing, personal_data, quality, secrets, suffix_model, token_counts, token_store, warc
from marketlens.llm.files import written
from marketlens.llm.text import mapped, small_batches
from marketlens.llm.tokens import Encoded

SEQUENCE_TOKENS = 1024
END_ID = 2


def _table(spark: SparkSession, src_dir: str, name: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(f"{src_dir}/{name}.parquet")


def _tokenizer(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens: doc_id, piece, start, length, ids_crc32.

    Only longer documents are cut; their first piece takes what does not fill a sequence.
    NULL text is the end token alone; NULL and repeated ids are passed on.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, rows, source = Encoded(batch["text"], tokenizer_path), [], []
        for i in range(batch.num_rows):
            ids = np.append(found.ids(i), np.uint32(end_id)).astype("<u4")
            cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
            for piece, (a, b) in enumerate(zip(cuts, cuts[1:])) if len(ids) >= capacity else [(0, (0, len(ids)))]:
                rows.append((piece, a, b - a, zlib.crc32(ids[a:b].tobytes())))
                source.append(i)
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"].take(pa.array(source)), *(pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), *[pa.int64()] * 3)))],
            ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        mapped(work), f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def packed(docs: DataFrame) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    # Written first: a task then holds one Python worker, not one that tokenises and one that packs.
    pieces = written(token_pieces(docs, _tokenizer("byte_bpe_50k.json")), "token_pieces")
    return packing.pack(pieces, "length", SEQUENCE_TOKENS).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_sequences(spark: SparkSession, src_dir: str) -> DataFrame:
    """The documents table packed into training sequences."""
    return packed(_table(spark, src_dir, "documents"))


def document_token_counts(spark: SparkSession, src_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    return token_counts.token_counts(_table(spark, src_dir, "documents"), _tokenizer("piece_bpe_32k.model"))


def archived_pages(spark: SparkSession, src_dir: str) -> DataFrame:
    """All pages written as web archives, with repeated payloads stored once, and read back."""
    folder = warc.write_archives(_table(spark, src_dir, "pages"))
    return warc.read_records(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, src_dir: str) -> DataFrame:
    """Repetition figures of every document and whether it is worth keeping."""
    return quality.quality_verdicts(_table(spark, src_dir, "documents"))


def benchmark_contamination(spark: SparkSession, src_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark."""
    return decontamination.contamination(
        _table(spark, src_dir, "documents"), _table(spark, src_dir, "benchmark")).drop("clean_text")


def stored_token_ids(spark: SparkSession, src_dir: str) -> DataFrame:
    """The corpus written as token-id files and read back: place, size and checksum of every document."""
    folder = token_store.write_tokens(_table(spark, src_dir, "documents"), _tokenizer("word_bpe_49k.json"), END_ID)
    return token_store.read_tokens(spark, folder).drop("token_ids")


def _count(spans: str, field: str, value: str | int) -> Column:
    return F.size(F.filter(spans, lambda s: s[field] == value)).cast("long")


def document_secrets(spark: SparkSession, src_dir: str) -> DataFrame:
    """Credentials in every document: counts of the plain formats, and where all of them stand."""
    found = secrets.secret_spans(_table(spark, src_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("secrets", lambda s: s["kind"].isin(*secrets.BASE_KINDS))
    return found.select(
        "doc_id",
        *(_count("secrets", "kind", k).alias(f"n_{k}") for k in secrets.BASE_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"), listed("secrets").alias("spans"))


def document_personal_data(spark: SparkSession, src_dir: str) -> DataFrame:
    """Personal data in every document: counts of the exact formats, and where all spans stand."""
    found = personal_data.personal_spans(_table(spark, src_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        *(_count("base_spans", "kind_no", k).alias(f"n_{name}") for k, name in enumerate(personal_data.BASE_KINDS)),
        F.sha2(personal_data.listed("base_spans"), 256).alias("base_sha256"), personal_data.listed("spans").alias("spans"))


def document_scores(spark: SparkSession, src_dir: str) -> DataFrame:
    """Log probability of every document; one in seven, chosen by a checksum of its id, is kept out of the training."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    return suffix_model.scored_texts(_table(spark, src_dir, "documents"), held_out)


def document_copies(spark: SparkSession, src_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their three-word runs."""
    return near_duplicates.near_duplicates(_table(spark, src_dir, "documents"), words=3, similarity_pct=85)


def vector_clusters(spark: SparkSession, src_dir: str) -> DataFrame:
    """The embeddings in 16 clusters, with each one's inertia and a checksum of its centroid."""
    found, centroids = clusters.clustered(spark.read.parquet(f"{src_dir}/embeddings.parquet"))
    found = written(found, "vector_clusters")
    digest = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    # One row per centroid.
    about = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(
        spark.createDataFrame(digest, "cluster int, centroid_sha256 string"), "cluster").withColumn(
        "inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def aligned_tokens(spark: SparkSession, src_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual its pairs of tokens are."""
    found = alignment.aligned(_table(spark, src_dir, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    slim = found.select(
        "doc_id", "n_a", "n_b", (F.length("links") / 8).cast("long").alias("n_groups"),
        F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"), "links")
    return alignment.with_link_counts(written(slim, "alignments")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
