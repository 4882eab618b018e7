"""A byte-level BPE encoder that applies merges to many documents at once, and its decoder."""

from __future__ import annotations

import base64
import heapq
from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetscope.llm.blocks import (
    as_list,
    binary_array,
    balanced_slices,
    map_blocks,
    lengths_to_offsets,
    cache_per_worker,
    raw_bytes,
)

# The pre-tokenization pattern that GPT-2 and its successors use to split text into words.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16, which tiktoken still treats as unassigned.
_NEWER_CHARACTER = (
    r"[\x{558}\x{58B}-\x{58C}\x{88F}\x{C5C}\x{CDC}\x{208F}\x{209D}-\x{209F}\x{A7CE}-\x{A7CF}"
    r"\x{A7D2}\x{A7D4}\x{A7DD}\x{A7E2}\x{A7F1}\x{AB6C}-\x{AB6D}\x{107BB}-\x{107BF}"
    r"\x{10940}-\x{10959}\x{10EC5}-\x{10EC7}\x{10ED9}-\x{10EEE}\x{11B0A}\x{11DB0}-\x{11DDB}"
    r"\x{11DE0}-\x{11DE9}\x{11DF1}\x{1246F}\x{12475}-\x{1247F}\x{12550}-\x{12686}"
    r"\x{16EA0}-\x{16EB8}\x{16EBB}-\x{16ED3}\x{16FF2}-\x{16FF6}\x{187F8}-\x{187FF}"
    r"\x{18CD6}-\x{18CDA}\x{18D09}-\x{18D20}\x{18D80}-\x{18DF2}\x{18E00}-\x{19191}"
    r"\x{191A0}-\x{191D2}\x{1B123}-\x{1B128}\x{1B168}\x{1D6A6}\x{1DF1F}-\x{1DF24}"
    r"\x{1DF2B}-\x{1DF81}\x{1DF90}-\x{1DF96}\x{1DFCD}-\x{1DFFF}\x{1E6C0}-\x{1E6DE}"
    r"\x{1E6E0}-\x{1E6E2}\x{1E6E4}-\x{1E6E5}\x{1E6E7}-\x{1E6ED}\x{1E6F0}-\x{1E6F4}"
    r"\x{1E6FE}-\x{1E6FF}\x{2B73A}-\x{2B73F}\x{2B81E}\x{2CEA2}-\x{2CEAD}\x{323B0}-\x{33479}"
    r"\x{3D000}-\x{3FC3F}]"
)
_UNASSIGNED = "\uffff"

_ENCODED_SCHEMA = "doc_id long, ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, decoded binary"
_NO_MERGE = np.iinfo(np.int32).max
_REPLAY_BYTES = 8 * 2**20
_IDS_PER_BATCH = 2**20


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, where each line holds a base64 token and its rank (token id)."""
    lines = (
        line.partition(b" ") for line in Path(path).read_bytes().splitlines() if line
    )
    return {base64.b64decode(token): int(rank) for token, _, rank in lines}


def encode(
    docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Return ``doc_id`` and token ``ids``, matching tiktoken's output without special tokens.

    Each task collects the distinct words in a block and applies the merges to all of them at
    once. A word's tokens do not depend on other words, so blocks are independent and no shuffle
    is needed. Returns one row per input row; empty or null text yields an empty ``ids`` array.
    """
    get_merge_table = cache_per_worker(docs.sparkSession, MergeTable, ranks)

    def encode_block(doc_ids: pa.Array, texts: pa.StringArray) -> tuple:
        return doc_ids, _encode_texts(texts, pattern, get_merge_table())

    return map_blocks(docs, encode_block, _ENCODED_SCHEMA, _REPLAY_BYTES)


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode token ids to bytes, returning ``doc_id``, ``ids`` and ``decoded``.

    ``decoded`` is null if ``ids`` is null or contains a null or out-of-vocabulary id.
    """
    get_token_bytes = cache_per_worker(encoded.sparkSession, _build_token_bytes, ranks)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in balanced_slices(_lengths(batch["ids"]), _IDS_PER_BATCH):
                chunk = batch[start:end]
                yield chunk.append_column(
                    "decoded", _decode_ids(chunk["ids"], get_token_bytes())
                )

    ids_df = encoded.select(col("doc_id").cast("long"), col("ids").cast("array<int>"))
    return ids_df.mapInArrow(decode_partition, _DECODED_SCHEMA)


def round_trip(
    docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Like ``encode`` followed by ``decode``, but uses one Python worker per task, not two."""
    get_merge_table = cache_per_worker(docs.sparkSession, MergeTable, ranks)
    get_token_bytes = cache_per_worker(docs.sparkSession, _build_token_bytes, ranks)

    def round_trip_block(doc_ids: pa.Array, texts: pa.StringArray) -> tuple:
        ids = _encode_texts(texts, pattern, get_merge_table())
        return doc_ids, ids, _decode_ids(ids, get_token_bytes())

    return map_blocks(docs, round_trip_block, _DECODED_SCHEMA, _REPLAY_BYTES)


class MergeTable:
    """The merge rank of every token pair whose concatenated bytes are also a token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        # Sentinel token that separates words and never merges.
        self.fence = max(ranks.values()) + 1
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        merges[self.fence << 32 | self.fence] = _NO_MERGE
        self._pairs, self._merged = np.array(sorted(merges.items())).T.copy()

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the token that each pair merges into, or ``_NO_MERGE``."""
        pairs = left.astype(np.int64) << 32 | right
        idx = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[idx] == pairs, self._merged[idx], _NO_MERGE)


class _PairIndex:
    """An inverted index from a token pair's merge rank to the positions where the pair occurs."""

    def __init__(self, size: int):
        self.rank_at = np.full(size, _NO_MERGE, np.int32)
        self._postings: dict[int, bytearray] = {}
        self._queue: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._queue)

    def post(self, positions: np.ndarray) -> None:
        """Add ``positions`` to the posting lists for their current ranks in ``rank_at``."""
        positions = positions[self.rank_at[positions] != _NO_MERGE]
        positions = positions[self.rank_at[positions].argsort()].astype(np.int32)
        ranks = self.rank_at[positions]
        packed = positions.tobytes()
        run_starts = np.flatnonzero(ranks != np.concatenate([[-1], ranks[:-1]]))
        bounds = [*(run_starts * positions.itemsize).tolist(), len(packed)]
        for rank, start, end in zip(ranks[run_starts].tolist(), bounds, bounds[1:]):
            if rank not in self._postings:
                self._postings[rank] = bytearray()
                heapq.heappush(self._queue, rank)
            self._postings[rank] += packed[start:end]

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and its sorted positions, skipping stale entries."""
        rank = heapq.heappop(self._queue)
        positions = np.frombuffer(self._postings.pop(rank), np.int32)
        return rank, np.sort(positions[self.rank_at[positions] == rank])


def replay_merges(
    words: list[bytes], table: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Apply the BPE merges to ``words`` and return the concatenated tokens and word offsets.

    The words form one doubly linked list of tokens. Merges run in ascending rank order. Each
    visits only its indexed positions, then indexes the new pairs formed on either side.
    """
    tokens = _initial_tokens(words, table)
    positions = np.arange(len(tokens), dtype=np.int32)
    prev_pos, next_pos = positions - 1, positions + 1
    index = _PairIndex(len(tokens))
    for chunk in np.array_split(positions[:-1], len(tokens) // _IDS_PER_BATCH + 1):
        index.rank_at[chunk] = table.rank_of(tokens[chunk], tokens[chunk + 1])
        index.post(chunk)

    while index:
        rank, candidates = index.pop()
        if not len(candidates):
            continue
        heads = _drop_overlapping_pairs(candidates, next_pos)
        merged = np.full(len(heads), rank)
        follows_merge = np.concatenate(
            [[False], next_pos[next_pos[heads[:-1]]] == heads[1:]]
        )
        left_ranks = table.rank_of(
            np.where(follows_merge, rank, tokens[prev_pos[heads]]), merged
        )
        right_ranks = table.rank_of(merged, tokens[next_pos[next_pos[heads]]])
        # A new pair of lower rank takes priority, so defer the remaining merges to its right.
        lower_rank_idx = np.flatnonzero(np.minimum(left_ranks, right_ranks) < rank)
        to_merge = slice(lower_rank_idx[0] + 1 if len(lower_rank_idx) else None)

        heads, tails = heads[to_merge], next_pos[heads[to_merge]]
        tokens[heads], tokens[tails], index.rank_at[tails] = rank, -1, _NO_MERGE
        next_pos[heads] = next_pos[tails]
        prev_pos[next_pos[heads]] = heads
        index.rank_at[heads] = right_ranks[to_merge]
        index.rank_at[prev_pos[heads]] = left_ranks[to_merge]
        deferred = candidates[candidates > tails[-1]]
        index.post(
            np.concatenate([heads, prev_pos[heads[~follows_merge[to_merge]]], deferred])
        )

    tokens = tokens[tokens >= 0]
    separator_positions = np.flatnonzero(tokens == table.fence)
    return tokens[tokens != table.fence], separator_positions - np.arange(
        len(separator_positions)
    )


def _initial_tokens(words: list[bytes], table: MergeTable) -> np.ndarray:
    """Split words into byte tokens between separators. In-vocabulary words stay a single token."""
    word_ids = np.array([table.ranks.get(word, -1) for word in words], np.int32)
    word_bytes = [
        word[:1] if is_token else word for word, is_token in zip(words, word_ids >= 0)
    ]
    offsets = lengths_to_offsets(
        np.fromiter(map(len, word_bytes), np.int64, len(word_bytes))
    )
    tokens = table.byte_tokens[np.frombuffer(b"".join(word_bytes), np.uint8)]
    tokens[offsets[:-1][word_ids >= 0]] = word_ids[word_ids >= 0]
    return np.insert(tokens, offsets, table.fence)


def _drop_overlapping_pairs(heads: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting with the first, in each overlapping run (e.g. "aaaa")."""
    overlaps = next_pos[heads[:-1]] == heads[1:]
    if not overlaps.any():
        return heads
    indices = np.arange(len(heads))
    run_starts = np.maximum.accumulate(
        np.where(np.concatenate([[False], overlaps]), 0, indices)
    )
    return heads[(indices - run_starts) % 2 == 0]


def _pretokenize(texts: pa.StringArray, pattern: str) -> Iterator[list[str]]:
    """Yield the words of each text, using the same Unicode character classes as tiktoken."""
    word_re = regex.compile(pattern)
    has_newer = pc.match_substring_regex(texts, _NEWER_CHARACTER)
    for text, needs_mask in zip(as_list(texts), has_newer.to_pylist()):
        if needs_mask:
            masked = pc.replace_substring_regex(
                text, _NEWER_CHARACTER, _UNASSIGNED
            ).as_py()
            yield [
                text[match.start() : match.end()] for match in word_re.finditer(masked)
            ]
        else:
            yield word_re.findall(text)


def _encode_texts(
    texts: pa.StringArray, pattern: str, table: MergeTable
) -> pa.ListArray:
    word_to_code = defaultdict(count().__next__)
    codes = array("i")
    doc_offsets = [0]
    for words in _pretokenize(texts, pattern):
        codes.extend(map(word_to_code.__getitem__, words))
        doc_offsets.append(len(codes))
    word_tokens = binary_array(
        *replay_merges([word.encode() for word in word_to_code], table)
    )
    id_bytes, offsets = raw_bytes(word_tokens.take(np.asarray(codes)))
    return pa.ListArray.from_arrays(offsets[doc_offsets] // 4, id_bytes.view(np.int32))


def _decode_ids(id_lists: pa.ListArray, token_bytes: pa.BinaryArray) -> pa.BinaryArray:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    tokens = token_bytes.take(pa.array(ids, mask=(ids < 0) | (ids >= len(token_bytes))))
    offsets = lengths_to_offsets(_lengths(id_lists)).astype(np.int32)
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
    )


def _build_token_bytes(ranks: dict[bytes, int]) -> pa.BinaryArray:
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary())


def _lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()
