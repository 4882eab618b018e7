"""Word-level tokenization of text batches, with caching so frequent words are encoded only once."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import accumulate, compress, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fleetscope.llm.blocks import as_list, binary_array, cache_per_worker, raw_bytes

BoundaryFinder = Callable[[np.ndarray], np.ndarray]

# Output format for token ids: contiguous little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_BYTES = 64
_WORDS_PER_CALL = 100
# Words that are safe to concatenate: ``before_blanks`` would split them at the same boundaries.
_JOINABLE_WORD_PATTERN = re.compile(rb" .*(?:[!-~]|[\xc3-\xdf].)", re.DOTALL)
_PROBE_TEXT = (
    "It's one, of the.\nEnd., a.b-c\nÉ  12 345\tΟΔΟΣ, é .\n\n e\u0301 東京 ".encode()
)


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, by default ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def before_blanks(data: np.ndarray) -> np.ndarray:
    """Return a mask over the UTF-8 bytes ``data[2:]`` marking spaces after a visible character.

    Only characters below U+0800 count as visible; a missed boundary just yields a longer word.
    """
    after_two_byte_char = (data[:-2] > 0xC2) & (data[:-2] < 0xE0)
    return (data[2:] == ord(" ")) & (
        _is_visible_ascii(data[1:-1]) | after_two_byte_char
    )


def around_words(data: np.ndarray) -> np.ndarray:
    """Like ``before_blanks``; also mark punctuation after a letter, and words that start a line."""
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    punctuation = is_letter[1:-1] & (data[2:] >= ord("!")) & (data[2:] <= ord("/"))
    starts_word = is_letter[2:] | ((data[2:] > 0xC2) & (data[2:] < 0xCA))
    line_starts = _is_visible_ascii(data[:-2]) & (data[1:-1] == ord("\n")) & starts_word
    return before_blanks(data) | punctuation | line_starts


class PreTokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: ``codes`` index ``distinct``; ``offsets`` delimit each text."""

    distinct: list[bytes]
    codes: np.ndarray
    offsets: np.ndarray


def pre_tokenize(
    texts: pa.StringArray, find_boundaries: BoundaryFinder | None
) -> PreTokenizedTexts:
    """Split texts losslessly into words; without ``find_boundaries`` each text is one word."""
    data, byte_offsets = raw_bytes(texts)
    is_start = np.zeros(len(data) + 1, bool)
    if find_boundaries:
        is_start[2:-1] = find_boundaries(data)
    is_start[byte_offsets] = True
    starts = np.flatnonzero(is_start)
    encoded = binary_array(data, starts).dictionary_encode()
    offsets = np.searchsorted(starts, byte_offsets)
    return PreTokenizedTexts(
        as_list(encoded.dictionary), encoded.indices.to_numpy(), offsets
    )


class WordCache:
    """Bounded cache of ``compute`` results for short words.

    Frequent words tend to appear early, so a full cache evicts its newest entries first.
    """

    def __init__(
        self,
        compute: Callable[[list[bytes]], Iterable],
        capacity: int = _MAX_CACHED_WORDS,
    ):
        self._compute = compute
        self._capacity = capacity
        self._known = {}

    def __call__(self, words: list[bytes]) -> list:
        results = list(map(self._known.get, words))
        miss_indices = [i for i, result in enumerate(results) if result is None]
        new_words = [words[i] for i in miss_indices]
        for i, word, result in zip(
            miss_indices, new_words, self._compute(new_words), strict=True
        ):
            results[i] = result
            if len(word) <= _MAX_CACHED_WORD_BYTES:
                self._known[word] = result
        if len(self._known) > self._capacity:
            for _ in range(len(self._known) - self._capacity * 3 // 4):
                self._known.popitem()
        return results


class Encoder:
    """Produces the same ids as a ``tokenizers`` model run on whole texts, plus an end id per text.

    Special token strings are encoded as ordinary text. A splitting strategy is used only if a
    probe shows that it agrees with the model's pre-tokenizer; without one, texts are not split.
    """

    def __init__(self, model_json: str, end_id: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(model_json)
        self._end_id = end_id
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        max_id = max(end_id, *self._tokenizer.get_vocab().values())
        self.id_type = np.dtype("<u2") if max_id < 2**16 else TOKEN_ID_DTYPE
        self._cuts = next(
            filter(self._changes_nothing, (around_words, before_blanks)), None
        )
        self._cache = WordCache(
            self._encode_words if self._cuts else self._encode_singly
        )

    @classmethod
    def shared(
        cls, spark: SparkSession, path: str | Path, end_id: int
    ) -> Callable[[], Encoder]:
        """Read the model once and return a function that gives tasks their worker's encoder."""
        return cache_per_worker(
            spark, cls, Path(path).read_text(encoding="utf-8"), end_id
        )

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets delimiting each text."""
        words = pre_tokenize(texts, self._cuts)
        packed = [*self._cache(words.distinct), self._packed([self._end_id])]
        codes = np.insert(words.codes, words.offsets[1:], len(packed) - 1)
        ids, byte_offsets = raw_bytes(pa.array(packed, pa.binary()).take(codes))
        offsets = (
            byte_offsets[words.offsets + np.arange(len(texts) + 1)]
            // self.id_type.itemsize
        )
        return ids.view(self.id_type), offsets.astype(np.int64)

    def _changes_nothing(self, find_boundaries: BoundaryFinder) -> bool:
        text_ids, *word_ids = self._encode_singly(
            [
                _PROBE_TEXT,
                *pre_tokenize(pa.array([_PROBE_TEXT]), find_boundaries).distinct,
            ]
        )
        return (
            text_ids == b"".join(word_ids) and self._tokenizer.pre_tokenizer is not None
        )

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode words, concatenating them where possible because per-call overhead dominates."""
        joinable = [
            _JOINABLE_WORD_PATTERN.fullmatch(word) is not None for word in words
        ]
        joined_ids = self._encode_joined(list(compress(words, joinable)))
        single_ids = iter(
            self._encode_singly(
                [word for word, can_join in zip(words, joinable) if not can_join]
            )
        )
        return [next(joined_ids if can_join else single_ids) for can_join in joinable]

    def _encode_joined(self, words: list[bytes]) -> Iterator[bytes]:
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            batch = list(
                map(bytes.decode, words[batch_start : batch_start + _WORDS_PER_CALL])
            )
            encoding = self._tokenizer.encode("".join(batch), add_special_tokens=False)
            token_starts = np.array([start for start, _ in encoding.offsets], np.int64)
            offsets = token_starts.searchsorted([0, *accumulate(map(len, batch))])
            ids, offsets = (
                self._packed(encoding.ids),
                (offsets * self.id_type.itemsize).tolist(),
            )
            yield from [ids[start:end] for start, end in pairwise(offsets)]

    def _encode_singly(self, words: list[bytes]) -> list[bytes]:
        encode = partial(self._tokenizer.encode, add_special_tokens=False)
        return [self._packed(encode(word.decode()).ids) for word in words]

    def _packed(self, ids: list[int]) -> bytes:
        return np.array(ids, self.id_type).tobytes()


def _is_visible_ascii(data: np.ndarray) -> np.ndarray:
    return (data > 0x20) & (data < 0x7F)
