"""Tests that word-by-word encoding produces the same token ids as full-text encoding."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from fleetscope.llm.blocks import balanced_slices
from fleetscope.llm.tokenizing import Encoder, WordCache, get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.llm.tokenizer_model import BYTE_LEVEL, WORD_LEVEL, ids_of

TRICKY_TEXTS = st.text("  \n\t\n..,'sdA1!×é\u0301\u00a0\u0085\u2003Σ東#", max_size=14)


@cache
def encoder_for(name):
    return Encoder(get_tokenizer_path(name).read_text(encoding="utf-8"), end_id=7)


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
@given(texts=st.lists(TRICKY_TEXTS | st.text(), min_size=1, max_size=8))
@example(texts=EDGE_CASE_TEXTS[1:])
@example(texts=["", ""])
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert encode_texts(encoder_for(name), texts) == [
        ids_of(name, text, 7) for text in texts
    ]


def test_encoder_supports_tokens_spanning_whitespace_and_32_bit_ids():
    vocabulary = {"a": 0, " ": 1, "a ": 2, "a a": 3}
    tokenizer = Tokenizer(models.BPE(vocabulary, [("a", " "), ("a ", "a")]))
    assert encode_texts(Encoder(tokenizer.to_str(), end_id=70_000), ["a a"]) == [
        [*tokenizer.encode("a a").ids, 70_000]
    ]


def test_word_cache_retains_earliest_short_words_within_capacity():
    cache_misses = []
    word_cache = WordCache(
        lambda batch: cache_misses.extend(batch) or map(len, batch), capacity=4
    )
    words = [b"a", b"bb", b"x" * 100, b"c", b"d", b"e"]
    assert word_cache(words) == word_cache(words) == [1, 2, 100, 1, 1, 1]
    assert cache_misses[len(words) :] == [b"x" * 100, b"d", b"e"]


@given(st.lists(st.integers(0, 50), max_size=30))
@settings(deadline=None)
def test_slices_cover_input_and_exceed_limit_by_at_most_one_entry(sizes):
    chunks = [
        sizes[start:end] for start, end in balanced_slices(np.array(sizes, int), 20)
    ]
    assert sum(chunks, []) == sizes
    assert all(chunk and sum(chunk[1:]) <= 20 for chunk in chunks)
