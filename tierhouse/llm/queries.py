"""Queries that run each corpus operator on the tables in a folder, using production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, sha2, size

from tierhouse.llm.corpus import read_table, get_tokenizer_path, text_or_empty
from tierhouse.llm.decontamination import flag_contamination
from tierhouse.llm.jaccard_join import cluster_near_duplicates
from tierhouse.llm.license_scan import load_builtin_licenses, scan_licenses
from tierhouse.llm.line_dedup import drop_frequent_lines
from tierhouse.llm.pieces import PieceModel, encode
from tierhouse.llm.quality import (
    QUALITY_THRESHOLD,
    fit_quality_model,
    is_held_out,
    quality_score,
)
from tierhouse.llm.sharding import assign_shards
from tierhouse.llm.token_counts import ByteVocabulary, count_tokens
from tierhouse.llm.vector_search import quantize_embeddings, search_top_k

PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_VOCABULARY_FILE = "byte_bpe_50k.json"


def document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes across shards and co-locating identical texts."""
    checksum = crc32(text_or_empty()).alias("text_crc32")
    assigned = assign_shards(
        read_table(spark, folder, "documents"), shards, carried=[checksum]
    )
    # Balancing by bytes reassigns all documents when a shard is added, so `grown_shard` is always null.
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def document_pieces(
    spark: SparkSession, folder: str, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return each document's SentencePiece ids with BPE-dropout, and whether they decode back to its text."""
    model = PieceModel(get_tokenizer_path(PIECE_MODEL_FILE))
    encoded = encode(
        read_table(spark, folder, "documents"), model, dropout=dropout, seed=seed
    )
    return encoded.withColumn("n_pieces", size("piece_ids").cast("long"))


def document_token_counts(
    spark: SparkSession, folder: str, limit: int = 1024
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed a context window of `limit` tokens."""
    counts = count_tokens(
        read_table(spark, folder, "documents"),
        ByteVocabulary(get_tokenizer_path(BYTE_VOCABULARY_FILE)),
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def nearest_embeddings(
    spark: SparkSession, folder: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the `k` nearest neighbours by inner product of each embedding whose id is divisible by `query_every`."""
    vectors = quantize_embeddings(read_table(spark, folder, "embeddings"))
    return search_top_k(vectors.filter(col("vec_id") % query_every == 0), vectors, k)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines found in ten or more documents, returning line counts and a hash of each document's remaining text."""
    cleaned = drop_frequent_lines(read_table(spark, folder, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark items and report where the matches occur."""
    return flag_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect known licences in each document, matching at the document, paragraph or line level."""
    return scan_licenses(
        read_table(spark, folder, "documents"), load_builtin_licenses(spark)
    )


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at Jaccard similarity 0.8 on five-word shingles."""
    return cluster_near_duplicates(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained on the labelled documents that are not held out."""
    documents = read_table(spark, folder, "documents")
    network = fit_quality_model(
        documents, read_table(spark, folder, "labels").filter(~is_held_out())
    )
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), quality_score(network).alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )
