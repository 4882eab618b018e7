"""Helpers for running vectorised code over a corpus in size-bounded blocks of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

BLOCK_BYTES = 4 * 2**20

# Each text counts as at least this many bytes, which also caps the number of rows per block.
_MIN_TEXT_BYTES = 512


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def select_ids_and_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to long and a sanitized, non-null ``text``."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitized_text().alias("text")
    )


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema to Arrow. Driver only, since it requires a SparkSession."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_blocks(
    docs: DataFrame,
    func: Callable[[pa.Array, pa.StringArray], Sequence],
    ddl: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func(doc_ids, texts)``, which returns the columns of ``ddl``, to every block.

    Texts are never split: a block holds about ``block_bytes`` of text, or one oversized text.
    """
    schema = arrow_schema(ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in iter_text_blocks(batches, block_bytes):
            yield pa.record_batch(list(func(doc_ids, texts)), schema=schema)

    return select_ids_and_texts(docs).mapInArrow(process_partition, ddl)


def iter_text_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.Array, pa.StringArray]]:
    """Split batches of documents into evenly sized blocks and yield their ids and texts."""
    for batch in batches:
        texts = batch["text"].cast(pa.string())
        sizes = np.maximum(pc.binary_length(texts).to_numpy(), _MIN_TEXT_BYTES)
        for start, end in balanced_slices(sizes, block_bytes):
            yield batch["doc_id"][start:end], texts[start:end]


def balanced_slices(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return the bounds of non-empty slices of ``sizes`` whose sums are about ``limit`` at most."""
    ends = np.cumsum(sizes, dtype=np.int64)
    total = int(ends[-1]) if len(ends) else 0
    split_points = np.linspace(0, total, -(-total // limit) + 1)[1:-1]
    return pairwise(
        sorted({0, *np.searchsorted(ends, split_points, "right").tolist(), len(ends)})
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Return a getter for tasks that lazily computes ``factory(*args)`` once per Python worker.

    The arguments are broadcast, so they must be of fixed size (e.g. a vocabulary).
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def raw_bytes(values: pa.StringArray | pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``values`` and the offsets that delimit each value."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return the slices of ``values`` delimited by ``offsets`` as a zero-copy binary array."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list; several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
