"""Candidate generation for a Jaccard join using a MinHash LSH forest (Bawa et al., 2005)."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    least,
    substring,
    xxhash64,
)

from fleetscope.llm.blocks import (
    arrow_schema,
    binary_array,
    balanced_slices,
    lengths_to_offsets,
    raw_bytes,
)
from fleetscope.llm.staging import staged
from fleetscope.llm.words import mix64

_LABEL = np.dtype(">u2")
_SHINGLES_PER_PASS = 2**16
_LEAF_SCHEMA = "path binary, item long, neighbour long, shared int"


@dataclass(frozen=True)
class LSHForest:
    """A forest of ``trees`` tries, each indexing items by a path of ``depth`` MinHashes.

    Two items with similarity s share the first d labels of a path with probability s ** d.
    """

    trees: int = 40
    depth: int = 8
    target_recall: float = 0.99999
    seed: int = 0

    def signatures(self, shingle_keys: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
        """Return the signature of each non-empty key set: every tree's index and MinHash labels."""
        rng = np.random.default_rng(self.seed)
        multipliers = rng.integers(
            0, 2**32, (self.trees, self.depth), np.uint32
        ) | np.uint32(1)
        hashes = (mix64(shingle_keys) >> 32).astype(np.uint32)
        offsets = lengths_to_offsets(sizes)
        paths = np.empty((len(sizes), self.trees, 1 + self.depth), np.uint32)
        paths[:, :, 0] = np.arange(self.trees)
        for first, last in balanced_slices(sizes, _SHINGLES_PER_PASS):
            chunk = hashes[offsets[first] : offsets[last]]
            starts = offsets[first:last] - offsets[first]
            for (tree, level), multiplier in np.ndenumerate(multipliers):
                paths[first:last, tree, 1 + level] = np.minimum.reduceat(
                    chunk * multiplier, starts
                )
        # The low bits of a MinHash are effectively random, and enough to distinguish values.
        labels = paths.astype(_LABEL).ravel()
        return binary_array(
            labels, np.arange(len(sizes) + 1) * self.trees * (1 + self.depth)
        )

    def shared_nodes(self, items: DataFrame, threshold: float) -> DataFrame:
        """Return ``(node, item)`` rows; items under the same node form candidate pairs.

        ``items`` has ``item`` and ``signature``. Range-sorting the paths flattens each trie so
        that a node's leaves are contiguous, and spreads an oversized node over many tasks.
        Most singleton nodes are dropped.
        """
        width = (1 + self.depth) * _LABEL.itemsize
        paths = [
            substring("signature", 1 + tree * width, width)
            for tree in range(self.trees)
        ]
        tries = items.select(explode(array(*paths)).alias("path"), "item")
        leaves = self._leaves_with_company(tries.orderBy("path", "item"), threshold)
        leaves = staged(leaves, "trie_leaves")
        length = self.prefix_length(self._longest_matches(leaves, threshold), threshold)
        prefix = substring("path", 1, (1 + length) * _LABEL.itemsize)
        return leaves.select(xxhash64(prefix).alias("node"), "item")

    def chance(self, similarity: float, length: int) -> float:
        """Return the probability that a pair shares a prefix of ``length`` in at least one tree."""
        return 1 - (1 - similarity**length) ** self.trees

    def shortest_prefix(self, threshold: float) -> int:
        """Return the longest prefix length that meets the target recall at exactly ``threshold``."""
        lengths = range(1, self.depth + 1)
        valid_lengths = [
            n for n in lengths if self.chance(threshold, n) >= self.target_recall
        ]
        if not valid_lengths:
            raise ValueError(
                f"{self.trees} trees cannot reach the target recall at {threshold}"
            )
        return max(valid_lengths)

    def prefix_length(self, match_counts: Mapping[int, int], threshold: float) -> int:
        """Return the longest prefix length that meets the target recall on the likely links.

        ``match_counts`` counts those links by their longest common prefix length. One extra link
        exactly at the threshold is always assumed, so sparse data gives short prefixes.
        """
        length, n_links = self.depth, sum(match_counts.values()) + 1
        while length > self.shortest_prefix(threshold):
            n_found = sum(
                count for n_shared, count in match_counts.items() if n_shared >= length
            )
            if n_found + self.chance(threshold, length) >= self.target_recall * n_links:
                break
            length -= 1
        return length

    def _leaves_with_company(self, tries: DataFrame, threshold: float) -> DataFrame:
        """Add each sorted leaf's common prefix length with its predecessor; drop isolated leaves."""
        schema = arrow_schema(_LEAF_SCHEMA)
        min_length = self.shortest_prefix(threshold)
        width = 1 + self.depth

        def scan_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                paths = raw_bytes(batch["path"])[0].view(_LABEL).reshape(-1, width)
                prefix_matches = np.logical_and.accumulate(
                    paths[1:] == paths[:-1], axis=1
                )
                n_shared = np.concatenate([[0], prefix_matches[:, 1:].sum(axis=1)])
                # Always keep the first and last leaves, which may have a match in another batch.
                is_match = np.concatenate([[True], n_shared[1:] >= min_length, [True]])
                items = batch["item"].to_numpy()
                columns = [batch["path"], items, np.roll(items, 1), n_shared]
                yield pa.record_batch(columns, schema=schema).filter(
                    is_match[:-1] | is_match[1:]
                )

        return tries.mapInArrow(scan_leaves, _LEAF_SCHEMA)

    def _longest_matches(self, leaves: DataFrame, threshold: float) -> dict[int, int]:
        """Count the likely links by the length of their longest common prefix.

        A pair is a likely link if it is adjacent in at least a third as many trees as expected
        for a pair at the threshold.
        """
        min_length = self.shortest_prefix(threshold)
        pairs = (
            leaves.filter(col("shared") >= min_length)
            .groupBy(least("item", "neighbour"), greatest("item", "neighbour"))
            .agg(F.count("*").alias("trees"), F.max("shared").alias("longest"))
        )
        likely_links = pairs.filter(
            col("trees") >= self.trees * threshold**min_length // 3
        )
        return dict(likely_links.groupBy("longest").count().collect())
