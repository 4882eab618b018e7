"""Exact set operations on the word shingles of a bounded number of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from fleetscope.llm.blocks import binary_array, lengths_to_offsets, concat_ranges
from fleetscope.llm.words import ngram_keys, split_words

_SHINGLES_PER_PRODUCT = 1024
_PADDING_CODE = -1


class Shingles:
    """All ``width``-word shingles in a batch of texts. Shorter texts are padded to one shingle."""

    def __init__(self, texts: pa.StringArray, width: int):
        self._words = split_words(texts)
        self._width = width
        lengths = np.maximum(self._words.per_text, width)
        offsets = lengths_to_offsets(lengths)
        self._codes = np.full(offsets[-1], _PADDING_CODE, np.int32)
        self._codes[concat_ranges(offsets[:-1], self._words.per_text)] = (
            self._words.codes
        )
        self.per_text = lengths - width + 1
        self._starts = concat_ranges(offsets[:-1], self.per_text)

    def keys(self) -> np.ndarray:
        """Return the hash of each shingle in text order. Hashes are stable across tasks."""
        word_keys = np.append(self._words.vocabulary_keys(), np.uint64(0))[self._codes]
        return ngram_keys(word_keys, self._width)[self._starts]

    def holdings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return postings grouped by shingle: signed key, text index and document frequency."""
        shingle_codes = self._numbers()
        shingle_ids, text_indices = self._memberships(shingle_codes)
        doc_frequencies = np.bincount(shingle_ids)
        keys = np.empty(len(doc_frequencies), np.uint64)
        keys[shingle_codes] = self.keys()
        return (
            keys[shingle_ids].view(np.int64),
            text_indices,
            doc_frequencies[shingle_ids],
        )

    def similarities(self) -> np.ndarray:
        """Return the pairwise Jaccard similarity matrix of the texts."""
        n_texts, (shingle_ids, text_indices) = len(self.per_text), self._memberships(
            self._numbers()
        )
        set_sizes = np.bincount(text_indices).astype(np.int32)

        # Only shingles in two or more texts contribute to an intersection. Multiply their
        # incidence matrix in column chunks.
        is_shared = np.bincount(shingle_ids) > 1
        columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
        text_indices = text_indices[is_shared[shingle_ids]]
        chunk_starts = np.arange(
            _SHINGLES_PER_PRODUCT, is_shared.sum(), _SHINGLES_PER_PRODUCT
        )
        split_points = np.searchsorted(columns, chunk_starts)
        intersection = np.zeros((n_texts, n_texts), np.int32)
        for chunk_columns, chunk_texts in zip(
            np.split(columns, split_points), np.split(text_indices, split_points)
        ):
            unique_texts, rows = np.unique(chunk_texts, return_inverse=True)
            incidence = np.zeros((len(unique_texts), _SHINGLES_PER_PRODUCT), np.float32)
            incidence[rows, chunk_columns % _SHINGLES_PER_PRODUCT] = 1
            intersection[np.ix_(unique_texts, unique_texts)] += (
                incidence @ incidence.T
            ).astype(np.int32)
        np.fill_diagonal(intersection, set_sizes)
        return intersection / (set_sizes[:, None] + set_sizes - intersection)

    def consensus(self) -> tuple[int, np.ndarray]:
        """Return a hash of the majority shingle set and each text's Jaccard similarity to it."""
        shingle_codes = self._numbers()
        shingle_ids, text_indices = self._memberships(shingle_codes)
        is_majority = 2 * np.bincount(shingle_ids) > len(self.per_text)
        intersection = np.bincount(text_indices, is_majority[shingle_ids])
        digest = xxhash.xxh3_64_digest(
            np.unique(self.keys()[is_majority[shingle_codes]])
        )
        union = np.bincount(text_indices) + is_majority.sum() - intersection
        return int.from_bytes(digest, signed=True), intersection / union

    def _numbers(self) -> np.ndarray:
        """Dictionary-encode shingles by their words rather than by hash to rule out collisions."""
        windows = np.lib.stride_tricks.sliding_window_view(self._codes, self._width)[
            self._starts
        ]
        shingle_bytes = binary_array(
            windows.ravel(), np.arange(len(windows) + 1) * self._width
        )
        return shingle_bytes.dictionary_encode().indices.to_numpy().astype(np.int64)

    def _memberships(self, shingle_codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (shingle id, text index) pairs in sorted order."""
        n_texts = len(self.per_text)
        pairs = np.sort(
            shingle_codes * n_texts + np.repeat(np.arange(n_texts), self.per_text)
        )
        return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], n_texts)
