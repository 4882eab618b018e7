"""Token ids in raw binary shards, with a minimal perfect hash index from document to offset.

A store is a directory accessible to all executors. All binary values are little-endian.

``shards/N.ids``
    Raw token ids, concatenated in ascending ``doc_id`` order.
``index/N.mph``
    The index for keys that hash to partition N: displacements, then one ``SLOT_DTYPE`` per key.
``manifest.json``
    The token id dtype, token count per shard and key count per index partition. Written last.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, xxhash64

from fleetscope.llm import perfect_hash
from fleetscope.llm.blocks import (
    arrow_schema,
    binary_array,
    balanced_slices,
    select_ids_and_texts,
    lengths_to_offsets,
    iter_text_blocks,
)
from fleetscope.llm.perfect_hash import DISPLACEMENT
from fleetscope.llm.staging import staged
from fleetscope.llm.tokenizing import TOKEN_ID_DTYPE, Encoder

SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<u4"), ("offset", "<u8"), ("n_tokens", "<u4")]
)

_LOCATION_FIELDS = ("shard", "offset", "n_tokens")
_INDEX_ENTRY_SCHEMA = "doc_id long, shard int, offset long, n_tokens long"
_DOCUMENT_SCHEMA = f"{_INDEX_ENTRY_SCHEMA}, start long, ids binary"
_KEYS_PER_PARTITION = 2**20
_IDS_PER_READ = 2**21
_SPARK_HASH_SEED = 42


@dataclass(frozen=True)
class TokenStore:
    """A handle to an existing store, with its tokens per shard and keys per index partition."""

    folder: str
    id_type: np.dtype
    shard_sizes: np.ndarray
    part_sizes: np.ndarray

    @classmethod
    def write(
        cls,
        docs_df: DataFrame,
        folder: str,
        tokenizer_path: str | Path,
        end_id: int = 0,
    ) -> TokenStore:
        """Tokenize each text, append ``end_id``, and write shards and index to a new directory.

        A null or empty text is stored as just ``end_id``. Rows with a null ``doc_id`` are dropped,
        and the rest are deduplicated by ``doc_id``, keeping the text that sorts first. One shard
        is written per shuffle partition. Task retries are idempotent: they rewrite the same file.
        """
        filesystem, root = _resolve_filesystem(folder)
        if filesystem.get_file_info(fs.FileSelector(root, allow_not_found=True)):
            raise FileExistsError(f"{folder} is not empty")
        get_encoder = Encoder.shared(docs_df.sparkSession, tokenizer_path, end_id)
        entries_df = staged(
            _write_shards(docs_df, folder, get_encoder), "token_entries"
        )
        shard_stats = (
            entries_df.groupBy("shard").agg(F.sum("n_tokens"), F.count("*")).collect()
        )
        n_partitions = max(
            len(shard_stats),
            sum(n_keys for *_, n_keys in shard_stats) // _KEYS_PER_PARTITION + 1,
        )
        manifest = {
            "id_type": get_encoder().id_type.str,
            "shard_sizes": _to_dense_list(
                {shard_id: n_tokens for shard_id, n_tokens, _ in shard_stats}
            ),
            "part_sizes": _to_dense_list(
                dict(_write_index(entries_df, folder, n_partitions).collect()),
                n_partitions,
            ),
        }
        with _create(folder, "manifest.json") as file:
            file.write(json.dumps(manifest).encode())
        return cls.open(folder)

    @classmethod
    def open(cls, folder: str) -> TokenStore:
        """Open the store in ``folder``."""
        with _open_input_file(folder, "manifest.json") as file:
            manifest = json.loads(file.read())
        sizes = (
            np.array(manifest[name], np.int64) for name in ("shard_sizes", "part_sizes")
        )
        return cls(folder, np.dtype(manifest["id_type"]), *sizes)

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if absent. Takes three reads at any store size."""
        key = np.array([doc_id], "<i8")
        spark_hash = int.from_bytes(
            xxhash.xxh64_digest(key, _SPARK_HASH_SEED), signed=True
        )
        partition_id = spark_hash % len(self.part_sizes)
        if not (n_keys := int(self.part_sizes[partition_id])):
            return None
        fingerprint = perfect_hash.compute_fingerprints(key)
        with _open_input_file(self.folder, _index_name(partition_id)) as index_file:
            [bucket] = perfect_hash.compute_buckets(fingerprint, n_keys)
            [slot_index] = perfect_hash.compute_slots(
                fingerprint, _read_array(index_file, DISPLACEMENT, bucket), n_keys
            )
            [slot] = _read_array(
                index_file, SLOT_DTYPE, slot_index, skip=_slots_offset(n_keys)
            )
        if slot["fingerprint"] != fingerprint[0]:
            return None
        with _open_input_file(self.folder, _shard_name(slot["shard"])) as shard_file:
            return _read_array(
                shard_file, self.id_type, slot["offset"], slot["n_tokens"]
            )

    def locate(self, keys_df: DataFrame) -> DataFrame:
        """Look up ``shard``, ``offset`` and ``n_tokens`` per distinct ``doc_id``, omitting misses."""
        schema = arrow_schema(_INDEX_ENTRY_SCHEMA)

        def probe_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            load_partition = lru_cache(1)(self._load_part)
            for partition_id, key_batch in _split_batches_by_key(batches, "part"):
                if n_keys := int(self.part_sizes[partition_id]):
                    displacements, slots = load_partition(partition_id)
                    doc_ids = key_batch["doc_id"].to_numpy()
                    fingerprints = perfect_hash.compute_fingerprints(doc_ids)
                    key_displacements = displacements[
                        perfect_hash.compute_buckets(fingerprints, n_keys)
                    ]
                    candidates = slots[
                        perfect_hash.compute_slots(
                            fingerprints, key_displacements, n_keys
                        )
                    ]
                    is_match = candidates["fingerprint"] == fingerprints
                    columns = [
                        doc_ids[is_match],
                        *(candidates[name][is_match] for name in _LOCATION_FIELDS),
                    ]
                    yield pa.record_batch(columns, schema=schema)

        distinct_keys_df = (
            keys_df.select(col("doc_id").cast("long")).dropna().distinct()
        )
        probe_keys_df = distinct_keys_df.withColumn(
            "part", _index_partition_id(len(self.part_sizes))
        )
        return probe_keys_df.orderBy("part", "doc_id").mapInArrow(
            probe_index, _INDEX_ENTRY_SCHEMA
        )

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Return the ``locate`` columns plus ``start`` (the global token offset) and ``ids``.

        ``ids`` holds little-endian unsigned 32-bit integers. Shards are read in file order.
        """
        schema = arrow_schema(_DOCUMENT_SCHEMA)
        shard_starts = lengths_to_offsets(self.shard_sizes)

        def read_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard_id, entries in _split_batches_by_key(batches, "shard"):
                with _open_input_file(self.folder, _shard_name(shard_id)) as shard_file:
                    for start, end in balanced_slices(
                        entries["n_tokens"].to_numpy(), _IDS_PER_READ
                    ):
                        chunk = entries[start:end]
                        offsets, lengths = (
                            chunk["offset"].to_numpy(),
                            chunk["n_tokens"].to_numpy(),
                        )
                        token_ids = _read_ranges(
                            shard_file, self.id_type, offsets, lengths
                        )
                        packed_ids = binary_array(
                            token_ids.astype(TOKEN_ID_DTYPE),
                            lengths_to_offsets(lengths),
                        )
                        columns = [
                            *chunk.columns,
                            shard_starts[shard_id] + offsets,
                            packed_ids,
                        ]
                        yield pa.record_batch(columns, schema=schema)

        # Set the partition count explicitly: entries are so small that Spark would use too few tasks.
        entries_df = self.locate(keys_df).repartitionByRange(
            len(self.shard_sizes) or 1, "shard", "offset"
        )
        return entries_df.sortWithinPartitions("shard", "offset").mapInArrow(
            read_documents, _DOCUMENT_SCHEMA
        )

    def _load_part(self, partition_id: int) -> tuple[np.ndarray, np.ndarray]:
        n_keys = int(self.part_sizes[partition_id])
        with _open_input_file(self.folder, _index_name(partition_id)) as index_file:
            displacements = _read_array(
                index_file, DISPLACEMENT, 0, perfect_hash.bucket_count(n_keys)
            )
            return displacements, _read_array(
                index_file, SLOT_DTYPE, 0, n_keys, _slots_offset(n_keys)
            )


def _write_shards(
    docs_df: DataFrame, folder: str, get_encoder: Callable[[], Encoder]
) -> DataFrame:
    """Return the index entries. Evaluating the result writes the shards as a side effect."""
    schema = arrow_schema(_INDEX_ENTRY_SCHEMA)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_id = TaskContext.get().partitionId()
        previous_doc_id = None
        with _create(folder, _shard_name(shard_id)) as shard_file:
            for doc_ids, texts in iter_text_blocks(batches):
                doc_ids = doc_ids.to_numpy()
                is_new = np.concatenate(
                    [[doc_ids[0] != previous_doc_id], doc_ids[1:] != doc_ids[:-1]]
                )
                previous_doc_id = doc_ids[-1]
                token_ids, offsets = get_encoder().encode(texts.filter(is_new))
                starts = offsets[:-1] + shard_file.tell() // token_ids.itemsize
                shard_file.write(token_ids.tobytes())
                columns = [
                    doc_ids[is_new],
                    np.full(len(starts), shard_id),
                    starts,
                    np.diff(offsets),
                ]
                yield pa.record_batch(columns, schema=schema)

    valid_df = select_ids_and_texts(docs_df).filter(col("doc_id").isNotNull())
    sorted_df = valid_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    return sorted_df.mapInArrow(write_shard, _INDEX_ENTRY_SCHEMA)


def _write_index(entries_df: DataFrame, folder: str, n_partitions: int) -> DataFrame:
    """Return the key count per index partition. Evaluating the result writes the index files."""

    def write_partition(entries: pa.Table) -> pa.Table:
        partition_id = entries["part"][0].as_py()
        n_keys = len(entries)
        fingerprints = perfect_hash.compute_fingerprints(entries["doc_id"].to_numpy())
        displacements = perfect_hash.find_displacements(fingerprints)
        key_displacements = displacements[
            perfect_hash.compute_buckets(fingerprints, n_keys)
        ]
        slot_indices = perfect_hash.compute_slots(
            fingerprints, key_displacements, n_keys
        )
        slots = np.zeros(n_keys, SLOT_DTYPE)
        slots["fingerprint"][slot_indices] = fingerprints
        for name in _LOCATION_FIELDS:
            slots[name][slot_indices] = entries[name].to_numpy()
        with _create(folder, _index_name(partition_id)) as index_file:
            index_file.write(displacements.tobytes() + slots.tobytes())
        return pa.table({"part": [partition_id], "n_keys": [n_keys]})

    grouped_entries = entries_df.withColumn(
        "part", _index_partition_id(n_partitions)
    ).groupBy("part")
    return grouped_entries.applyInArrow(write_partition, "part long, n_keys long")


def _index_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("doc_id"), n_partitions)


def _to_dense_list(sizes: dict[int, int], length: int = 0) -> list[int]:
    return [
        sizes.get(index, 0) for index in range(length or max(sizes, default=-1) + 1)
    ]


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], name: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split each batch into one slice per key. Batches must be sorted by the column ``name``."""
    for batch in batches:
        keys, lengths = np.unique(batch[name].to_numpy(), return_counts=True)
        for key, start, length in zip(
            keys.tolist(), lengths_to_offsets(lengths), lengths
        ):
            yield key, batch.slice(start, length)


def _shard_name(shard_id: int) -> str:
    return f"shards/{shard_id:06d}.ids"


def _index_name(partition_id: int) -> str:
    return f"index/{partition_id:06d}.mph"


def _slots_offset(n_keys: int) -> int:
    return perfect_hash.bucket_count(n_keys) * DISPLACEMENT.itemsize


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    uri = path.replace("s3a://", "s3://", 1) if ":/" in path else Path(path).absolute()
    return fs.FileSystem.from_uri(uri)


def _open_input_file(folder: str, name: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(f"{folder}/{name}")
    return filesystem.open_input_file(path)


@contextmanager
def _create(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so readers never see a partial file."""
    filesystem, path = _resolve_filesystem(f"{folder}/{name}")
    parent = path.rpartition("/")[0]
    filesystem.create_dir(parent)
    temp_path = f"{parent}/_attempt_{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as file:
        yield file
    filesystem.move(temp_path, path)


def _read_array(
    file: pa.NativeFile, dtype: np.dtype, at: int, count: int = 1, skip: int = 0
) -> np.ndarray:
    """Read ``count`` items starting at index ``at`` of an array stored at byte offset ``skip``."""
    content = file.read_at(int(count) * dtype.itemsize, skip + int(at) * dtype.itemsize)
    return np.frombuffer(content, dtype, int(count))


def _read_ranges(
    file: pa.NativeFile, dtype: np.dtype, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read ascending ranges of items, coalescing adjacent ranges into a single read."""
    group_starts = np.flatnonzero(
        np.concatenate([[True], starts[1:] != (starts + lengths)[:-1]])
    )
    merged_ranges = zip(starts[group_starts], np.add.reduceat(lengths, group_starts))
    return np.concatenate(
        [_read_array(file, dtype, start, length) for start, length in merged_ranges]
    )
