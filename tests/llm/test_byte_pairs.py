"""Test that byte-pair encoding matches tiktoken and decoding restores the original text."""

from __future__ import annotations

import sys
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetscope.llm import byte_pairs, queries
from fleetscope.llm.tokenizing import get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.support import collect_row_counts


def load_ranks(name="byte_bpe_50k.tiktoken"):
    return byte_pairs.read_ranks(get_tokenizer_path(name))


def make_tiktoken_encoder(ranks):
    pattern = byte_pairs.SPLIT_PATTERN
    return tiktoken.Encoding(
        "", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode


@given(
    st.lists(
        st.text("ab", min_size=2, max_size=5), unique=True, min_size=3, max_size=25
    ),
    st.lists(st.text("ab", min_size=1, max_size=20), min_size=1, max_size=6),
)
@settings(deadline=None, max_examples=400)
def test_merges_match_tiktoken_for_any_rank_order(tokens, words):
    vocab = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    ranks = {token: rank for rank, token in enumerate(vocab)}
    table = byte_pairs.MergeTable(ranks)
    ids, offsets = byte_pairs.replay_merges([word.encode() for word in words], table)
    actual = [word_ids.tolist() for word_ids in np.split(ids, offsets[1:-1])]
    assert actual == list(map(make_tiktoken_encoder(ranks), words))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, [(1, None), (2, "")], []], ids=["odd", "blank", "none"]
)
def test_round_trip(spark, name, rows):
    ranks = load_ranks(name)
    decoded = byte_pairs.decode(
        byte_pairs.encode(make_documents_df(spark, rows), ranks), ranks
    )
    encode = make_tiktoken_encoder(ranks)
    assert Counter(
        (r.doc_id, tuple(r.ids), r.decoded) for r in decoded.collect()
    ) == Counter(
        (doc_id, tuple(encode(text or "")), (text or "").encode())
        for doc_id, text in rows
    )
    assert (
        byte_pairs.round_trip(make_documents_df(spark, rows), ranks).collect()
        == decoded.collect()
    )


def test_word_boundaries_match_tiktoken_for_all_letters_and_digits(spark):
    # "'s" is split off as a unit only if the preceding character is classed as a letter or digit.
    characters = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    text, ranks = "'s".join(characters), load_ranks()
    [encoded] = byte_pairs.encode(
        make_documents_df(spark, [(1, text)], partitions=1), ranks
    ).collect()
    assert np.array_equal(encoded.ids, make_tiktoken_encoder(ranks)(text))


def test_invalid_utf8_is_read_with_replacement_characters(spark):
    # The middle byte is deliberately invalid UTF-8.
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    decoded = byte_pairs.decode(byte_pairs.encode(docs, load_ranks()), load_ranks())
    assert decoded.first().decoded.decode() == "a\N{REPLACEMENT CHARACTER}b"


def test_invalid_token_ids_decode_to_null(spark):
    rows = [(1, [64, 65]), (2, None), (3, [64, None]), (4, [-1]), (5, [10**6]), (6, [])]
    encoded = spark.createDataFrame(rows, "doc_id long, ids array<int>").coalesce(1)
    decoded = dict(
        byte_pairs.decode(encoded, load_ranks()).select("doc_id", "decoded").collect()
    )
    assert decoded == {1: b"ab", 2: None, 3: None, 4: None, 5: None, 6: b""}
