"""Test that sequence packing preserves all tokens, leaves no gaps and groups similar documents."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from fleetscope.llm import queries
from fleetscope.llm.hilbert import hilbert_keys
from fleetscope.llm.packing import assemble_sequences, pack_along_curve
from fleetscope.llm.tokenizing import get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.llm.tokenizer_model import WORD_LEVEL, ids_of, pack_token_ids
from tests.support import collect_row_counts


def pack_documents(spark, rows, sequence_length, partitions=3):
    docs = make_documents_df(spark, rows, partitions)
    return pack_along_curve(docs, get_tokenizer_path(WORD_LEVEL), 2, sequence_length)


def sort_and_validate_pieces(pieces, sequence_length):
    """Return pieces sorted by position, asserting that they are contiguous and in curve order."""
    sorted_pieces = sorted(pieces.collect(), key=lambda p: (p.sequence_id, p.offset))
    position = 0
    for piece in sorted_pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length
    assert all(a.curve_key <= b.curve_key for a, b in pairwise(sorted_pieces))
    return sorted_pieces


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 1), (2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_edge_case_rows_round_trip_regardless_of_partitioning(spark):
    pieces = pack_documents(spark, EDGE_CASE_ROWS, 100)
    rebuilt = []
    for piece in sort_and_validate_pieces(pieces, 100):
        if piece.start == 0:
            rebuilt.append([piece.doc_id, b""])
        assert rebuilt[-1][0] == piece.doc_id and len(rebuilt[-1][1]) == 4 * piece.start
        rebuilt[-1][1] += piece.ids
    expected = Counter(
        (doc_id, pack_token_ids(ids_of(WORD_LEVEL, text, 2)))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert Counter(map(tuple, rebuilt)) == expected
    assert collect_row_counts(
        pack_documents(spark, EDGE_CASE_ROWS[::-1], 100, partitions=7)
    ) == collect_row_counts(pieces)


@pytest.mark.parametrize("n_words, padding", [(10, 5), (11, 0)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, n_words, padding):
    text = " ".join("abcdefghijk"[:n_words])
    sequences = assemble_sequences(
        pack_documents(spark, [(1, text)], 8), pad_id=9, sequence_length=8
    )
    ids = ids_of(WORD_LEVEL, text, 2)
    assert sorted(collect_row_counts(sequences)) == [
        (0, 8, pack_token_ids(ids[:8])),
        (1, len(ids) - 8, pack_token_ids(ids[8:] + [9] * padding)),
    ]


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(spark, [], 8).count() == 0
