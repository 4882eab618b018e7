"""Stupid-backoff scores (Brants et al., 2007) of every document against the rest of its corpus.

The plan is relational: explode the n-grams, hash-partition them, aggregate them into a count table,
join that table back to them, and sum per document. Data is shuffled in columnar *cells*, each
holding the distinct n-grams of one document block in one hash partition. A frequent n-gram thus
takes one entry per block, and an entry takes about six bytes instead of twenty for a row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
)

from fleetscope.llm.blocks import (
    arrow_schema,
    map_blocks,
    lengths_to_offsets,
    concat_ranges,
)
from fleetscope.llm.staging import staged
from fleetscope.llm.words import ngram_keys, split_words

_BLOCK_SCHEMA = (
    "n_words long, doc_ids array<long>, lengths binary, vocabulary binary, codes binary"
)
_CELL_SCHEMA = "block long, part long, keys binary, counts binary"
_TOTALS_SCHEMA = "block long, part long, totals binary"
_SCORE_SCHEMA = "doc_id long, n_words long, log10_score double, matches array<long>"


def backoff_scores(
    docs: DataFrame,
    order: int = 3,
    discount: float = 0.4,
    ngrams_per_part: int = 2**20,
    fan_out: int = 4096,
) -> DataFrame:
    """Score each document using the n-gram counts of all other documents.

    A word scores ``count(context + word) / count(context)`` for the longest context (up to
    ``order - 1`` preceding words in its document) whose n-gram occurs in another document. Each
    backoff step multiplies the score by ``discount``. The count of the empty context is the total
    word count of the other documents; an unseen word backs off once more and gets a count of one.
    Counts are leave-one-out, since a document would otherwise never back off. Duplicate texts and
    rows still inflate each other's scores, so deduplicate first. N-grams are identified by 64-bit
    hashes.

    Returns ``doc_id``, ``n_words``, ``log10_score`` (summed over the words), ``matches`` (the
    number of words scored at each n-gram length from 0 to ``order``) and ``perplexity``. A text
    that is null or has no words gets a score of 0 and a null perplexity.

    ``ngrams_per_part`` bounds a task's memory and ``fan_out`` bounds the number of cells it emits
    at a time; neither affects the result.
    """
    blocks = map_blocks(docs, _encode_block, _BLOCK_SCHEMA)
    blocks = staged(
        blocks.withColumn("block", monotonically_increasing_id()), "word_blocks"
    )
    corpus_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    min_parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_parts = max(min_parts, math.ceil(corpus_words / ngrams_per_part))
    n_parts = min(target_parts, fan_out)

    # Process one n-gram length at a time, so only one large shuffle is on disk at once.
    totals_dfs = []
    for n in range(1, order + 1):
        totals = _compute_corpus_totals(
            _partition_ngram_counts(blocks, n, n_parts), n_parts, target_parts, fan_out
        )
        totals_dfs.append(totals.withColumn("n", lit(n)))
    schema = arrow_schema(_SCORE_SCHEMA)

    def score_block(block: pa.Table, block_totals: pa.Table) -> pa.Table:
        [row] = block.to_pylist()
        columns = _sum_per_document(
            _Block(row), block_totals, order, discount, corpus_words
        )
        return pa.table([row["doc_ids"], *columns], schema=schema)

    totals_by_block = reduce(DataFrame.unionByName, totals_dfs).groupBy("block")
    scores = (
        blocks.groupBy("block")
        .cogroup(totals_by_block)
        .applyInArrow(score_block, _SCORE_SCHEMA)
    )
    return scores.withColumn(
        "perplexity", F.pow(10, -try_divide("log10_score", "n_words"))
    )


class _Block:
    """A decoded document block: each word's hash key, document index and position within it."""

    def __init__(self, row: dict):
        self.lengths = _unpack(row["lengths"])
        self.word_keys = _unpack_sorted(row["vocabulary"])[_unpack(row["codes"])]
        self.owners = np.repeat(np.arange(len(self.lengths)), self.lengths)
        self.places = concat_ranges(np.zeros_like(self.lengths), self.lengths)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the end index and hash key of each n-gram that lies within a single document."""
        ends = np.flatnonzero(self.places >= n - 1)
        return ends, ngram_keys(self.word_keys, n)[ends - (n - 1)]


def _encode_block(doc_ids: pa.Array, texts: pa.StringArray) -> list:
    words = split_words(texts)
    vocabulary, code_map = np.unique(words.vocabulary_keys(), return_inverse=True)
    packed = (
        _pack(words.per_text),
        _pack_sorted(vocabulary),
        _pack(code_map[words.codes]),
    )
    return [[value] for value in (len(words.codes), doc_ids.to_pylist(), *packed)]


def _partition_ngram_counts(blocks: DataFrame, n: int, n_parts: int) -> DataFrame:
    """Count the n-grams of each block and partition them into cells by hash range."""
    schema = arrow_schema(_CELL_SCHEMA)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in map(pa.StructScalar.as_py, batch.to_struct_array()):
                keys, counts = np.unique(_Block(row).ngrams(n)[1], return_counts=True)
                yield pa.record_batch(
                    _cells(row["block"], keys, counts, n_parts), schema=schema
                )

    return blocks.drop("doc_ids").mapInArrow(count_ngrams, _CELL_SCHEMA)


def _cells(
    block_id: int, keys: np.ndarray, counts: np.ndarray, n_parts: int
) -> list[list]:
    """Split the ascending ``keys`` and their counts by hash range and return the cell columns."""
    parts, sizes = np.unique(
        (keys >> 32) * np.uint64(n_parts) >> 32, return_counts=True
    )
    slices = [slice(*bounds) for bounds in pairwise(lengths_to_offsets(sizes))]
    packed = [_pack_sorted(keys[s]) for s in slices], [_pack(counts[s]) for s in slices]
    return [[block_id] * len(parts), parts.tolist(), *packed]


class _CountTable:
    """The distinct ``keys`` of a group of cells and their summed ``counts``."""

    def __init__(self, cells: pa.Table):
        keys = [_unpack_sorted(packed) for packed in cells["keys"].to_pylist()]
        self._cells = cells
        self._cuts = np.cumsum([len(cell_keys) for cell_keys in keys])[:-1]
        self.keys, self._row_of_entry = np.unique(
            np.concatenate(keys), return_inverse=True
        )
        self.counts = np.bincount(
            self._row_of_entry, _unpack_and_concat(cells["counts"])
        ).astype(np.int64)

    def join_to_cells(self, totals: np.ndarray) -> pa.Table:
        """Return the ``totals`` for each cell's keys, in key order, omitting the keys."""
        by_cell = map(_pack, np.split(totals[self._row_of_entry], self._cuts))
        return self._cells.select(["block", "part"]).append_column(
            "totals", [list(by_cell)]
        )


def _compute_corpus_totals(
    cells: DataFrame, n_parts: int, target_parts: int, fan_out: int
) -> DataFrame:
    """Aggregate the counts in each hash partition and join the totals back to its cells.

    The count table is built and joined in the same task, so it is never shuffled. Splitting a
    block across too many partitions would leave its cells nearly empty. If the partitions are
    still too large, their cells are therefore pre-aggregated in salted groups (*bundles*), and
    each bundle is recursively repartitioned as if it were a block.
    """
    n_bundles = math.ceil(target_parts / n_parts)
    n_subparts = n_parts * min(n_bundles, fan_out)
    schema = arrow_schema(_CELL_SCHEMA)

    def join_local_counts(part: pa.Table) -> pa.Table:
        return (table := _CountTable(part)).join_to_cells(table.counts)

    def repartition_bundle(bundle: pa.Table) -> pa.Table:
        table = _CountTable(bundle)
        bundle_id = bundle["bundle"][0].as_py()
        return pa.table(
            _cells(bundle_id, table.keys, table.counts, n_subparts), schema=schema
        )

    def join_totals(bundle: pa.Table, totals: pa.Table) -> pa.Table:
        return _CountTable(bundle).join_to_cells(
            _unpack_and_concat(totals.sort_by("part")["totals"])
        )

    if n_bundles == 1:
        return staged(
            cells.groupBy("part").applyInArrow(join_local_counts, _TOTALS_SCHEMA),
            "totals",
        )
    salted_key = col("part") * n_bundles + pmod(xxhash64("block"), n_bundles)
    bundles = staged(cells.withColumn("bundle", salted_key), "bundles").groupBy(
        "bundle"
    )
    bundle_totals = _compute_corpus_totals(
        bundles.applyInArrow(repartition_bundle, _CELL_SCHEMA),
        n_subparts,
        target_parts,
        fan_out,
    )
    cogrouped = bundles.cogroup(bundle_totals.groupBy("block"))
    return staged(cogrouped.applyInArrow(join_totals, _TOTALS_SCHEMA), "totals")


def _sum_per_document(
    block: _Block,
    block_totals: pa.Table,
    order: int,
    discount: float,
    corpus_words: int,
) -> tuple[np.ndarray, np.ndarray, list]:
    """Return each document's word count, summed log10 score and match counts by n-gram length."""
    context_counts = np.maximum(corpus_words - block.lengths, 1)[block.owners]
    ratio = 1 / context_counts
    match_lengths = np.zeros(len(context_counts), np.int64)
    for n in range(1, order + 1):
        totals = block_totals.filter(pc.equal(block_totals["n"], n)).sort_by("part")[
            "totals"
        ]
        ngram_counts = _leave_one_out_counts(block, n, _unpack_and_concat(totals))
        seen = (ngram_counts > 0) & (context_counts > 0)
        ratio[seen], match_lengths[seen] = ngram_counts[seen] / context_counts[seen], n
        context_counts = np.roll(ngram_counts, 1)

    n_backoffs = np.minimum(block.places + 1, order) - match_lengths
    n_docs, width = len(block.lengths), order + 1
    scores = np.bincount(
        block.owners, np.log10(ratio) + n_backoffs * math.log10(discount), n_docs
    )
    matches = np.bincount(
        block.owners * width + match_lengths, minlength=n_docs * width
    )
    return block.lengths, scores, matches.reshape(n_docs, width).tolist()


def _leave_one_out_counts(block: _Block, n: int, totals: np.ndarray) -> np.ndarray:
    """Return, for each word, how often the n-gram ending at it occurs in other documents."""
    ends, keys = block.ngrams(n)
    _, ngram_idx = np.unique(keys, return_inverse=True)
    doc_ngrams = block.owners[ends] * len(totals) + ngram_idx
    _, inverse, in_doc_counts = np.unique(
        doc_ngrams, return_inverse=True, return_counts=True
    )
    counts = np.zeros(len(block.places), np.int64)
    counts[ends] = totals[ngram_idx] - in_doc_counts[inverse]
    return counts


def _pack(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress 64-bit integers, so unused bytes take almost no space."""
    planes = values.astype("<i8", copy=False).view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(planes.ravel(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return planes.T.ravel().view("<i8")


def _unpack_and_concat(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int64), *map(_unpack, column.to_pylist())])


def _pack_sorted(keys: np.ndarray) -> bytes:
    return _pack(np.diff(keys, prepend=np.uint64(0)).view(np.int64))


def _unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(_unpack(packed).view(np.uint64))
