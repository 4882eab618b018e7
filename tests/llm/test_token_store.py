"""Tests that token store lookups by key return exactly what was written."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest

from fleetscope.llm import perfect_hash, queries
from fleetscope.llm.token_store import TokenStore
from fleetscope.llm.tokenizing import get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.llm.tokenizer_model import BYTE_LEVEL, ids_of, pack_token_ids
from tests.support import settings, collect_row_counts


def build_expected_layout(rows):
    """Return ``(doc_id, start, ids)`` for the lexicographically smallest text per non-null id."""
    sorted_docs = sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    )
    layout, start = [], 0
    for doc_id, text in sorted(dict(reversed(sorted_docs)).items()):
        layout.append((doc_id, start, ids := ids_of(BYTE_LEVEL, text, 0)))
        start += len(ids)
    return layout


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        TokenStore.write(
            make_documents_df(spark, EDGE_CASE_ROWS),
            str(path),
            get_tokenizer_path(BYTE_LEVEL),
        )
    return path


@pytest.mark.parametrize("n_keys", [1, 2, 3, 4, 7, 16, 100, 50_000])
def test_hash_is_perfect_and_minimal(n_keys):
    fingerprints = perfect_hash.compute_fingerprints(np.arange(n_keys) * 64 - 100)
    displacements = perfect_hash.find_displacements(fingerprints)
    key_displacements = displacements[
        perfect_hash.compute_buckets(fingerprints, n_keys)
    ]
    assert sorted(
        perfect_hash.compute_slots(fingerprints, key_displacements, n_keys)
    ) == list(range(n_keys))


def test_shards_contain_only_token_ids_in_order(written):
    shards = sorted(written.glob("shards/*"))
    payload = np.concatenate([np.fromfile(shard, "<u2") for shard in shards])
    assert len(shards) > 1
    assert payload.tolist() == [
        token_id
        for *_, ids in build_expected_layout(EDGE_CASE_ROWS)
        for token_id in ids
    ]


def test_get_returns_stored_ids_or_none_for_unknown_keys(written):
    store = TokenStore.open(str(written))
    assert all(
        store.get(doc_id).tolist() == ids
        for doc_id, _, ids in build_expected_layout(EDGE_CASE_ROWS)
    )
    assert all(store.get(doc_id) is None for doc_id in range(2000, 2200))


@pytest.mark.parametrize("every", [1, 3])
def test_fetch_returns_one_row_per_matching_key(spark, written, every):
    requested_docs = build_expected_layout(EDGE_CASE_ROWS)[::every]
    keys = [(doc_id,) for doc_id, *_ in requested_docs] * 2 + [(None,), (2000,)]
    fetched_df = TokenStore.open(str(written)).fetch(make_documents_df(spark, keys))
    expected = Counter(
        (doc_id, start, pack_token_ids(ids)) for doc_id, start, ids in requested_docs
    )
    assert collect_row_counts(fetched_df, "doc_id", "start", "ids") == expected


def test_write_rejects_non_empty_directory(spark, written):
    with pytest.raises(FileExistsError):
        TokenStore.write(
            make_documents_df(spark, []), str(written), get_tokenizer_path(BYTE_LEVEL)
        )


def test_empty_store_returns_no_results(spark, tmp_path):
    store = TokenStore.write(
        make_documents_df(spark, []), str(tmp_path), get_tokenizer_path(BYTE_LEVEL)
    )
    assert store.get(1) is None
    assert store.fetch(make_documents_df(spark, [(1,)])).count() == 0
