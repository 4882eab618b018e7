"""Word splitting and 64-bit n-gram hashing for batches of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fleetscope.llm.blocks import as_list

# The increment and the two multipliers of the SplitMix64 generator.
_HASH_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class EncodedWords(NamedTuple):
    """Words in text order, as ``codes`` into ``vocabulary``; ``per_text`` holds word counts."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    per_text: np.ndarray

    def vocabulary_keys(self) -> np.ndarray:
        """Return a hash of each distinct word that is stable across batches."""
        word_bytes = as_list(self.vocabulary.cast(pa.binary()))
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )


def split_words(texts: pa.StringArray) -> EncodedWords:
    """Split on ASCII whitespace (U+0020, U+0009 to U+000D), preserving case and punctuation."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(parts.flatten(), "")
    text_indices = np.repeat(np.arange(len(texts)), parts.value_lengths().to_numpy())
    word_counts = np.bincount(
        text_indices[is_word.to_numpy(zero_copy_only=False)], minlength=len(texts)
    )
    encoded = parts.flatten().filter(is_word).dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), word_counts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + _HASH_INCREMENT
    values = (values ^ (values >> np.uint64(30))) * _HASH_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _HASH_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def ngram_keys(word_keys: np.ndarray, n: int) -> np.ndarray:
    """Return a hash key for each full sliding window of ``n`` words."""
    keys = word_keys
    for offset in range(1, n):
        keys = mix64(keys[:-1]) + word_keys[offset:]
    return keys
