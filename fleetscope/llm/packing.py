"""Pack documents into training sequences so that similar documents share a context window."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    when,
)

from fleetscope.llm.blocks import (
    arrow_schema,
    binary_array,
    balanced_slices,
    map_blocks,
    lengths_to_offsets,
    concat_ranges,
    raw_bytes,
)
from fleetscope.llm.hilbert import hilbert_keys
from fleetscope.llm.staging import staged
from fleetscope.llm.tokenizing import TOKEN_ID_DTYPE, Encoder
from fleetscope.llm.words import mix64
from fleetscope.operators.ranking import add_preceding_sum

SEQUENCE_LENGTH = 4096

_HASHED_FEATURES = 512
_KEY_BITS = 62
_IDS_PER_BATCH = 2**21
_PIECE_SCHEMA = (
    "doc_id long, doc_tokens long, curve_key long,"
    " start long, length long, sequence_id long, offset long, ids binary"
)


def pack_along_curve(
    docs_df: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    dimensions: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Concatenate documents in Hilbert curve order and split the token stream into sequences.

    Each document is tokenized and terminated with ``end_id``, so an empty or null text still has
    one token. Its ``curve_key`` is computed from hashed token counts projected to ``dimensions``
    coordinates; ties are broken by ``doc_id``. Every sequence except the last is full, regardless
    of input partitioning. Rows with a null or duplicate ``doc_id`` are packed like any other.

    Returns one row per document piece: ``start`` within the document, ``length``,
    ``sequence_id``, ``offset`` within the sequence, and ``ids`` as little-endian 32-bit integers.
    Only keys and lengths are sorted; token ids are shuffled once, in the join on row id.
    """
    get_encoder = Encoder.shared(docs_df.sparkSession, tokenizer_path, end_id)
    projection = np.random.default_rng(seed).standard_normal(
        (_HASHED_FEATURES, dimensions)
    )

    def encode_block(doc_ids: pa.Array, texts: pa.StringArray) -> tuple:
        token_ids, offsets = get_encoder().encode(texts)
        keys = curve_keys(token_ids, offsets, projection)
        return doc_ids, np.diff(offsets), keys, binary_array(token_ids, offsets)

    encoded_df = map_blocks(
        docs_df,
        encode_block,
        "doc_id long, doc_tokens long, curve_key long, ids binary",
    )
    encoded_df = staged(
        encoded_df.withColumn("row", monotonically_increasing_id()), "encoded"
    )
    sort_cols = ["curve_key", "doc_id", "doc_tokens", "row"]
    positions_df = add_preceding_sum(
        encoded_df.select(*sort_cols), [], sort_cols, "doc_tokens", "position"
    )
    # Use a shuffle hash join built on the narrow side to avoid sorting the token ids.
    positioned_df = encoded_df.join(
        positions_df.select("row", "position").hint("shuffle_hash"), "row"
    )
    return _split_at_sequence_boundaries(positioned_df, sequence_length)


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate the pieces of each sequence into ``ids``; ``n_tokens`` excludes padding.

    A short sequence is right-padded to full length, unless its length is a power of two.
    """
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)").alias("ids"),
    )
    padding = lit(np.array([pad_id], TOKEN_ID_DTYPE).tobytes())
    padded_ids = rpad("ids", lit(sequence_length * TOKEN_ID_DTYPE.itemsize), padding)
    is_power_of_two = bit_count("n_tokens") == 1
    return sequences_df.withColumn(
        "ids", when(is_power_of_two, col("ids")).otherwise(padded_ids)
    )


def curve_keys(
    token_ids: np.ndarray, offsets: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    """Return the Hilbert key of each document; ``offsets`` must delimit non-empty documents."""
    (n_features, dimensions), n_docs = projection.shape, len(offsets) - 1
    feature_by_token = mix64(
        np.arange(int(token_ids.max()) + 1, dtype=np.uint64)
    ) % np.uint64(n_features)
    flat_indices = np.repeat(np.arange(n_docs) * n_features, np.diff(offsets))
    flat_indices += feature_by_token.astype(np.int32)[token_ids]
    counts = np.bincount(flat_indices, minlength=n_docs * n_features).reshape(
        n_docs, n_features
    )
    # Square roots of relative frequencies form a unit vector, so each projected coordinate is
    # approximately standard normal.
    points = np.sqrt(counts / np.diff(offsets)[:, None]) @ projection
    bits = min(_KEY_BITS // dimensions, 20)
    return hilbert_keys(((2**bits - 1) / (1 + np.exp(-points))).astype(np.int64), bits)


def _split_at_sequence_boundaries(
    positioned_df: DataFrame, sequence_length: int
) -> DataFrame:
    """Split each document at sequence boundaries, given its global token offset ``position``."""
    schema = arrow_schema(_PIECE_SCHEMA)

    def split_documents(docs: pa.RecordBatch) -> pa.RecordBatch:
        doc_starts = docs["position"].to_numpy()
        doc_lengths = docs["doc_tokens"].to_numpy()
        first_seq_ids = doc_starts // sequence_length
        n_pieces = (doc_starts + doc_lengths - 1) // sequence_length - first_seq_ids + 1
        doc_indices = np.repeat(np.arange(len(docs)), n_pieces)
        seq_ids = concat_ranges(first_seq_ids, n_pieces)
        starts = np.maximum(doc_starts[doc_indices], seq_ids * sequence_length)
        lengths = (
            np.minimum(
                (doc_starts + doc_lengths)[doc_indices], (seq_ids + 1) * sequence_length
            )
            - starts
        )
        token_bytes, _ = raw_bytes(docs["ids"])
        token_ids = token_bytes.view(
            f"<u{len(token_bytes) // doc_lengths.sum()}"
        ).astype(TOKEN_ID_DTYPE)
        columns = [
            docs[name].take(doc_indices)
            for name in ("doc_id", "doc_tokens", "curve_key")
        ]
        columns += [
            starts - doc_starts[doc_indices],
            lengths,
            seq_ids,
            starts % sequence_length,
        ]
        return pa.record_batch(
            [*columns, binary_array(token_ids, lengths_to_offsets(lengths))],
            schema=schema,
        )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in balanced_slices(
                batch["doc_tokens"].to_numpy(), _IDS_PER_BATCH
            ):
                yield split_documents(batch[start:end])

    return positioned_df.mapInArrow(split_batches, _PIECE_SCHEMA)
