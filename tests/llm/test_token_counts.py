"""Tests that token counts and scores match the unigram tokenizers, including tie-breaking."""

from __future__ import annotations

import struct
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import models

from fleetscope.llm import queries
from fleetscope.llm.token_counts import Lattice, count_unigram_tokens
from fleetscope.llm.tokenizing import get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.support import collect_row_counts

MODEL = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def count_whole_text():
    """Return a reference token counter: a ``tokenizers`` unigram model with the same vocabulary."""
    model = SentencePieceProcessor(model_file=str(get_tokenizer_path(MODEL)))
    reserved_checks = (model.is_control, model.is_unknown, model.is_byte)
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(check(piece_id) for check in reserved_checks)
    }
    unigram = models.Unigram([("\ue000unknown", 0.0), *scores.items()], unk_id=0)

    def count_tokens(text):
        tokens = unigram.tokenize(model.normalize(text or ""))
        return sum(1 if token.id else len(token.value.encode()) for token in tokens)

    return count_tokens


@given(
    st.dictionaries(
        st.text("abc", min_size=1, max_size=4), st.integers(-4, -1), min_size=1
    ),
    st.text("abcd", max_size=16),
)
@settings(deadline=None, max_examples=500)
def test_lattice_matches_tokenizer_on_ties_and_unknown_characters(scores, text):
    scores = {piece: float(score) for piece, score in scores.items()}
    unigram = models.Unigram([("?", 0.0), *scores.items()], unk_id=0)
    assert Lattice(scores, byte_fallback=False).best(text)[0] == len(
        unigram.tokenize(text)
    )


def test_tie_break_prefers_longer_last_piece_over_fewer_pieces():
    scores = {"a": -1.0, "b": -1.0, "cd": -1.0, "abc": -2.0, "d": -1.0, "c": -5.0}
    assert Lattice(scores, byte_fallback=True).best("abcd") == (3, -3.0)
    assert Lattice(scores, byte_fallback=True).best("a東é") == (6, -31.0)


def test_token_counts_match_reference_on_edge_cases(spark, count_whole_text):
    counts_df = count_unigram_tokens(
        make_documents_df(spark, EDGE_CASE_ROWS), get_tokenizer_path(MODEL)
    )
    expected = Counter(
        (doc_id, count_whole_text(text)) for doc_id, text in EDGE_CASE_ROWS
    )
    assert collect_row_counts(counts_df, "doc_id", "n_tokens") == expected


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_or_null_input_has_no_tokens(spark, rows):
    counts_df = count_unigram_tokens(
        make_documents_df(spark, rows), get_tokenizer_path(MODEL)
    )
    assert collect_row_counts(counts_df) == Counter(
        (doc_id, 0, 0.0) for doc_id, _ in rows
    )
