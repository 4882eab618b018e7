"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All but the last preserve the input columns, including any
extra ones. Null text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, length

from fleetscope.llm.classifier import filter_by_quality
from fleetscope.llm.host_rules import filter_by_rules
from fleetscope.llm.jaccard_join import drop_near_duplicates
from fleetscope.llm.packing import assemble_sequences, pack_along_curve
from fleetscope.llm.secret_scan import redact_secrets
from fleetscope.llm.staging import staged
from fleetscope.llm.tokenizing import get_tokenizer_path
from fleetscope.session import get_session
from fleetscope.sources.inputs import read_input

TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and sources that mostly fail the quality rules."""
    return filter_by_rules(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on ``labels`` and drop low-quality documents; no-op without labels."""
    return filter_by_quality(docs, read_input(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each group."""
    return drop_near_duplicates(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in each document and recompute ``n_chars`` if present."""
    redacted = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return the segments with token ids and a checksum."""
    segments = pack_along_curve(docs, get_tokenizer_path(TOKENIZER), END_ID)
    return segments.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("near_duplicates", near_duplicates),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument(
        "output", help="new folder for the padded sequences, as Parquet"
    )
    args = parser.parse_args()
    assemble_sequences(run(get_session(), args.data), pad_id=END_ID).write.parquet(
        args.output
    )
