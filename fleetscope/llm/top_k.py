"""Exact top-k inner-product search by no-random-access aggregation (Fagin et al., 2001)."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    rint,
    sequence,
    transform,
    xxhash64,
)

from fleetscope.functions.columns import is_true
from fleetscope.llm.blocks import arrow_schema
from fleetscope.operators.ranking import top_k

_MATCH_SCHEMA = "query_id long, vec_id long, score long"
_QUERIES_PER_PASS = 128
_INT64_LIMITS = np.iinfo(np.int64)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``, which holds ``floor(scale * x)`` for each component x.

    Quantized values are stored as doubles to avoid overflow. Rows with a null id, a null
    vector, or a null or non-finite component are dropped.
    """
    scaled = transform(col("embedding").cast("array<double>"), lambda x: x * scale)
    scaled_df = embeddings.select(
        col("vec_id").cast("long").alias("vec_id"), scaled.alias("vector")
    )
    is_finite = forall("vector", lambda x: is_true(F.abs(x) < math.inf))
    floored = transform("vector", lambda x: rint(x) - (rint(x) > x).cast("double"))
    return scaled_df.filter(col("vec_id").isNotNull() & is_finite).withColumn(
        "vector", floored
    )


def search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = 8192,
    block_rows: int = 8192,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's top ``k`` matches.

    Both inputs come from ``quantize``. The score is the exact inner product; ties go to the
    smaller ``vec_id``, and a query never matches its own id. Shorter vectors are zero-padded,
    and scores are clamped to the range of a long. Rows are deduplicated by id, keeping the
    lexicographically smallest vector.

    Candidates are hash-partitioned into shards and queries into blocks, so task memory is
    bounded regardless of input size. Only ``k`` rows per query and shard are merged.
    """
    n_blocks = queries.count() // block_rows + 1
    n_shards = candidates.count() // shard_rows + 1
    tiled_queries = _deduplicate_vectors(queries).select(
        "*", _hash_bucket(n_blocks, "block"), _explode_buckets(n_shards, "shard")
    )
    tiled_candidates = _deduplicate_vectors(candidates).select(
        "*", _explode_buckets(n_blocks, "block"), _hash_bucket(n_shards, "shard")
    )
    schema = arrow_schema(_MATCH_SCHEMA)

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(block) or not len(shard):
            return schema.empty_table()
        return pa.table(
            list(_search_tile(block, shard.sort_by("vec_id"), k)), schema=schema
        )

    tiles = tiled_queries.groupBy("block", "shard").cogroup(
        tiled_candidates.groupBy("block", "shard")
    )
    order_by = [desc("score"), "vec_id"]
    top_matches = top_k(
        tiles.applyInArrow(search_tile, _MATCH_SCHEMA),
        ["query_id"],
        order_by,
        k,
        "rank",
    )
    return top_matches.select("query_id", "rank", "vec_id", "score")


class SortedLists:
    """Per-dimension lists of a shard's ``(row, value)`` entries, sorted by descending magnitude.

    Weights can be positive or negative, so the magnitude of the unread entries bounds how much
    they can change a score in either direction.
    """

    def __init__(self, vectors: np.ndarray):
        self.rows = np.argsort(-np.abs(vectors), axis=0)
        self.values = np.take_along_axis(vectors, self.rows, axis=0)

    def best(self, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` row indices and the scan depth for each query in ``weights``.

        All lists are scanned in lockstep, half of the remaining entries at a time. A query stops
        once the lower bounds of ``k`` rows exceed the upper bound of every other row. Rows that
        cannot reach any active query's top ``k`` are pruned. Ties go to the lower row index.
        """
        n_rows, depth = len(self.rows), 0
        seen_values = np.zeros_like(self.values)
        is_unread = np.ones(self.values.shape, bool)
        top_rows = np.zeros((len(weights), k), np.int64)
        depths = np.zeros(len(weights), np.int64)
        active_queries = np.arange(len(weights))
        candidates = np.arange(n_rows)
        while len(active_queries):
            scan_range = slice(depth, depth := depth + (n_rows - depth + 1) // 2)
            np.put_along_axis(
                seen_values, self.rows[scan_range], self.values[scan_range], axis=0
            )
            np.put_along_axis(is_unread, self.rows[scan_range], False, axis=0)
            max_unread = np.abs(self.values[min(depth, n_rows - 1)])

            # Scale scores by n_rows and subtract the row index as a tiebreaker, so each is unique.
            scaled_weights = weights[active_queries] * n_rows
            partial_scores = scaled_weights @ seen_values[candidates].T - candidates
            error_bound = (
                np.abs(scaled_weights) @ (is_unread[candidates] * max_unread).T
            )
            threshold = np.partition(partial_scores - error_bound, -k, axis=1)[
                :, -k, None
            ]
            is_candidate = partial_scores + error_bound >= threshold

            is_done = is_candidate.sum(axis=1) == k
            top_rows[active_queries[is_done]] = candidates[
                is_candidate[is_done].nonzero()[1]
            ].reshape(-1, k)
            depths[active_queries[is_done]] = depth
            active_queries = active_queries[~is_done]
            candidates = candidates[is_candidate[~is_done].any(axis=0)]
        return top_rows, depths

    def resolve(self, row_indices: np.ndarray) -> np.ndarray:
        """Reconstruct the vectors for ascending ``row_indices`` in one pass over the lists."""
        depth, dimension = np.isin(self.rows, row_indices).nonzero()
        vectors = np.zeros((len(row_indices), self.values.shape[1]), self.values.dtype)
        positions = row_indices.searchsorted(self.rows[depth, dimension])
        vectors[positions, dimension] = self.values[depth, dimension]
        return vectors


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(F.min("vector")).toDF("vec_id", "vector")


def _hash_bucket(n_buckets: int, output_col: str) -> Column:
    return pmod(xxhash64("vec_id"), n_buckets).cast("int").alias(output_col)


def _explode_buckets(n_buckets: int, output_col: str) -> Column:
    return explode(sequence(lit(0), lit(n_buckets - 1))).alias(output_col)


def _search_tile(block: pa.Table, shard: pa.Table, k: int) -> tuple[np.ndarray, ...]:
    """Return query ids, match ids and scores; fetch ``k + 1`` since self-matches are dropped."""
    weights, vectors = _exact_matrices(block, shard)
    sorted_lists = SortedLists(vectors)
    n_matches = min(k + 1, len(shard))
    row_indices, scores = [], []
    for batch in np.array_split(weights, math.ceil(len(weights) / _QUERIES_PER_PASS)):
        top_rows, _ = sorted_lists.best(batch, n_matches)
        unique_rows, inverse = np.unique(top_rows.ravel(), return_inverse=True)
        row_indices.append(top_rows.ravel())
        scores.append(
            (
                sorted_lists.resolve(unique_rows)[inverse]
                * batch.repeat(n_matches, axis=0)
            ).sum(axis=1)
        )
    query_ids = block["vec_id"].to_numpy().repeat(n_matches)
    vec_ids = shard["vec_id"].to_numpy()[np.concatenate(row_indices)]
    scores = np.clip(
        np.concatenate(scores), _INT64_LIMITS.min, _INT64_LIMITS.max
    ).astype(np.int64)
    return tuple(
        column[query_ids != vec_ids] for column in (query_ids, vec_ids, scores)
    )


def _exact_matrices(block: pa.Table, shard: pa.Table) -> list[np.ndarray]:
    """Zero-pad both inputs to one width, as doubles if all bounds stay exact, else Python ints."""
    vector_cols = [table["vector"].combine_chunks() for table in (block, shard)]
    lengths = [column.value_lengths().to_numpy() for column in vector_cols]
    width = max(1, *(int(row_lengths.max()) for row_lengths in lengths))
    matrices = [np.zeros((len(column), width)) for column in vector_cols]
    for matrix, column, row_lengths in zip(matrices, vector_cols, lengths):
        matrix[np.arange(width) < row_lengths[:, None]] = column.flatten().to_numpy()
    max_term = math.prod(int(np.abs(matrix).max()) + 1 for matrix in matrices)
    if max_term * width * len(shard) < 2**53:
        return matrices
    return [np.frompyfunc(int, 1, 1)(matrix) for matrix in matrices]
