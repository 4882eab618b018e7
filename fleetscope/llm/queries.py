"""Predefined corpus jobs over a data directory's ``documents``, ``labels`` and ``embeddings``.

Jobs that produce token ids, files or spans return checksums so that results are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from fleetscope.llm import byte_pairs, top_k
from fleetscope.llm.backoff import backoff_scores
from fleetscope.llm.classifier import score_quality
from fleetscope.llm.host_rules import evaluate_documents
from fleetscope.llm.jaccard_join import similarity_classes
from fleetscope.llm.packing import pack_along_curve
from fleetscope.llm.secret_scan import PATTERNS, scan_secrets
from fleetscope.llm.token_counts import count_unigram_tokens
from fleetscope.llm.token_store import TokenStore
from fleetscope.llm.tokenizing import get_tokenizer_path
from fleetscope.session import new_scratch_path
from fleetscope.sources.inputs import read_input


def token_store_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a new token store and read each one back through the index."""
    docs_df = read_input(spark, data_dir, "documents")
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    store = TokenStore.write(
        docs_df, new_scratch_path(spark, "token_store"), tokenizer_path, end_id=0
    )
    return store.fetch(docs_df).select("doc_id", "start", "n_tokens", _ids_crc32())


def curve_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents by similarity into 4096-token sequences, returning one row per piece."""
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    pieces_df = pack_along_curve(
        read_input(spark, data_dir, "documents"), tokenizer_path, end_id=2
    )
    placement_cols = ("doc_tokens", "sequence_id", "offset", "curve_key")
    return pieces_df.select("doc_id", "start", "length", _ids_crc32(), *placement_cols)


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's best unigram segmentation (32,000-piece vocabulary)."""
    model_path = get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    return count_unigram_tokens(read_input(spark, data_dir, "documents"), model_path)


def trigram_backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out word trigram backoff model."""
    return backoff_scores(read_input(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and links (5-word shingles, Jaccard 0.8)."""
    return similarity_classes(read_input(spark, data_dir, "documents"))


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against document-level and source-level quality rules."""
    return evaluate_documents(read_input(spark, data_dir, "documents"))


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with byte-level BPE and decode the token ids back to text."""
    ranks = byte_pairs.read_ranks(
        get_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return byte_pairs.round_trip(
        read_input(spark, data_dir, "documents"), ranks
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def kernel_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on 80% of the labels and score every document."""
    docs_df, labels_df = (
        read_input(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_quality(docs_df, labels_df)


def nested_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plaintext secrets per document and list the spans of plaintext and encoded secrets."""
    plaintext_findings = F.filter("findings", lambda finding: ~finding["decoded"])

    def count_findings(kind: str) -> Column:
        return size(
            F.filter(plaintext_findings, lambda finding: finding["kind"] == kind)
        ).cast("long")

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    return scan_secrets(read_input(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_findings(kind).alias(f"n_{kind}") for kind in PATTERNS),
        sha2(format_spans(plaintext_findings), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def exact_vector_search(
    spark: SparkSession, data_dir: str, k: int = 5, query_stride: int = 50
) -> DataFrame:
    """Find the top ``k`` matches among all vectors for each id divisible by ``query_stride``."""
    vectors_df = top_k.quantize(read_input(spark, data_dir, "embeddings"))
    return top_k.search(
        vectors_df.filter(col("vec_id") % query_stride == 0), vectors_df, k
    )


def _ids_crc32() -> Column:
    return crc32("ids").alias("ids_crc32")
