"""Jaccard similarity self-join on word shingles, and near-duplicate removal based on it.

Exact duplicates are first collapsed into one *item*. An LSH forest generates candidates among the
items. These are assigned to blocks of bounded size, and each pair of blocks with candidates is a
*tile*, which one task verifies against the actual texts. A tile returns link counts and a
spanning forest, so the pairs within a large group are counted but never materialized as rows.

The largest groups tend to be one template with small changes. Their *core*, the items so close
to the template that they must all be linked, is counted without pairwise comparisons.
Texts that only share boilerplate are separated before grouping; see ``crowds``.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from fleetscope.functions.columns import or_zero
from fleetscope.llm.blocks import (
    as_list,
    select_ids_and_texts,
    map_blocks,
    sanitized_text,
)
from fleetscope.llm.components import connected_components
from fleetscope.llm.crowds import split_oversized_nodes
from fleetscope.llm.lsh_forest import LSHForest
from fleetscope.llm.shingles import Shingles
from fleetscope.llm.staging import staged
from fleetscope.operators.joins import lookup_join
from fleetscope.operators.ranking import first_per_group
from fleetscope.session import checkpoint, checkpoint_with_metrics

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BLOCK_SHINGLES = 2**19

# A minimum weight caps the items per block, bounding a tile's matrix as well as its text size.
_MIN_WEIGHT = 512


def similarity_classes(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    forest: LSHForest = LSHForest(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_links`` for every row of ``docs``.

    Two rows are linked if the Jaccard similarity of their sets of ``shingle_words`` consecutive
    words is at least ``threshold``. ``n_links`` counts a row's links, including those to exact
    duplicates. Each connected component is a class, identified by its smallest ``doc_id`` (null
    if it has none). A text with fewer words is one shingle, so it links only to texts with the
    same words; null, empty and blank texts link to each other. There are no false positives, and
    recall is set by the forest's ``target_recall``.
    """
    rows, classes = _classify(docs, threshold, shingle_words, forest, block_shingles)
    labelled = lookup_join(rows.select("doc_id", "digest"), classes, ["digest"])
    return labelled.select("doc_id", col("keeper.doc_id").alias("class_id"), "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    forest: LSHForest = LSHForest(),
) -> DataFrame:
    """Keep the canonical row of each class from ``similarity_classes``, with all its columns."""
    _, classes = _classify(docs, threshold, shingle_words, forest, BLOCK_SHINGLES)
    canonical_keys = classes.filter(col("digest") == col("keeper.digest")).select(
        "keeper"
    )
    keyed = docs.select(
        _row_key(_text_digest()).alias("keeper"), struct("*").alias("row")
    )
    canonical_rows = keyed.join(canonical_keys, "keeper", "left_semi")
    return first_per_group(canonical_rows, ["keeper"], [col("keeper.doc_id")]).select(
        "row.*"
    )


def _text_digest() -> Column:
    return unhex(sha2(sanitized_text(), 256))


def _row_key(digest: Column) -> Column:
    """Return a key of id and text digest; the minimum key in a class marks its canonical row."""
    doc_id = col("doc_id").cast("long")
    fields = {"unnamed": doc_id.isNull(), "doc_id": doc_id, "digest": digest}
    return struct(*(value.alias(name) for name, value in fields.items()))


def _classify(
    docs: DataFrame,
    threshold: float,
    shingle_words: int,
    forest: LSHForest,
    block_shingles: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the ``digest`` of each row, and ``keeper`` and ``n_links`` for each digest."""
    rows = staged(_compute_signatures(docs, shingle_words, forest), "signatures")
    items = checkpoint(
        rows.groupBy("digest")
        .agg(
            F.min("row").alias("item"),
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            greatest(F.max("n_shingles"), lit(_MIN_WEIGHT)).alias("weight"),
        )
        .select("item", _row_key(col("digest")).alias("key"), "copies", "weight")
    )
    signatures = rows.select(col("row").alias("item"), "signature")
    signatures = signatures.join(
        items.select("item").hint("shuffle_hash"), "item", "left_semi"
    )
    nodes, max_node_size = _drop_singleton_nodes(
        forest.shared_nodes(signatures, threshold)
    )

    # Among exact duplicates, take the text only from the item's representative row.
    candidate_items = items.join(nodes.select("item").distinct(), "item")
    texts = select_ids_and_texts(docs).select(
        _row_key(_text_digest()).alias("key"), "text"
    )
    candidates = texts.join(candidate_items.hint("shuffle_hash"), "key").dropDuplicates(
        ["key"]
    )
    candidates = staged(candidates.drop("key"), "candidates")

    if max_node_size > (max_block_items := block_shingles // _MIN_WEIGHT):
        is_oversized = col("n_items") > max_block_items
        split_nodes = split_oversized_nodes(
            nodes.filter(is_oversized), candidates, threshold, shingle_words
        )
        nodes, _ = _drop_singleton_nodes(
            nodes.filter(~is_oversized).select("node", "item").union(split_nodes)
        )
    verified = _compute_links(
        candidates, nodes, threshold, shingle_words, block_shingles
    )

    link_counts = verified.groupBy("item").agg(F.sum("links").alias("links"))
    with_roots = items.join(
        connected_components(verified.select("item", "root")), "item", "left"
    )
    with_roots = with_roots.join(link_counts, "item", "left").withColumn(
        "root", coalesce("root", "item")
    )
    canonical_keys = with_roots.groupBy("root").agg(F.min("key").alias("keeper"))
    n_links = or_zero("links") + col("copies") - 1
    classes = lookup_join(with_roots, canonical_keys, ["root"])
    return rows, classes.select("key.digest", "keeper", n_links.alias("n_links"))


def _compute_signatures(
    docs: DataFrame, shingle_words: int, forest: LSHForest
) -> DataFrame:
    def hash_texts(doc_ids: pa.Array, texts: pa.StringArray) -> tuple:
        digests = [
            hashlib.sha256(text).digest() for text in as_list(texts.cast(pa.binary()))
        ]
        shingles = Shingles(texts, shingle_words)
        signatures = forest.signatures(shingles.keys(), shingles.per_text)
        return doc_ids, digests, shingles.per_text, signatures

    hashed = map_blocks(
        docs,
        hash_texts,
        "doc_id long, digest binary, n_shingles long, signature binary",
    )
    return hashed.withColumn("row", monotonically_increasing_id())


def _drop_singleton_nodes(nodes: DataFrame) -> tuple[DataFrame, int]:
    """Return multi-item nodes with ``n_items`` and ``least`` added, and the largest node size."""
    counts = nodes.groupBy("node").agg(
        F.min("item").alias("least"), count("*").alias("n_items")
    )
    shared = lookup_join(nodes, counts.filter(col("n_items") > 1), ["node"])
    return checkpoint_with_metrics(shared, or_zero(F.max("n_items")))


def _compute_links(
    candidates: DataFrame,
    nodes: DataFrame,
    threshold: float,
    shingle_words: int,
    block_shingles: int,
) -> DataFrame:
    """Compare the candidates that share a node; return rows of ``item``, ``links`` and ``root``.

    Items are grouped by the smallest item they share a node with, so near-duplicates usually
    end up in the same group.
    """
    groups = checkpoint(nodes.groupBy("item").agg(F.min("least").alias("group")))
    grouped = candidates.drop("text").join(groups, "item")
    texts = candidates.drop("weight")
    large_groups = (
        _assign_blocks(grouped, block_shingles)
        .filter(col("blocks") > 1)
        .select("item", "block")
    )
    cores = _find_cores(texts.join(large_groups, "item"), threshold, shingle_words)
    members = checkpoint(grouped.join(cores, "item", "left"))
    regrouped = members.withColumn("group", coalesce("core", "group"))
    block_pairs = _assign_block_pairs(
        nodes, checkpoint(_assign_blocks(regrouped, block_shingles))
    )
    verified = _verify(texts.join(block_pairs, "item"), threshold, shingle_words)
    return staged(verified.unionByName(_compute_core_links(members)), "links")


def _assign_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Add the number of ``blocks`` each group needs and each member's hash-assigned ``block``."""
    sizes = members.groupBy("group").agg(
        ceil(F.sum("weight") / block_shingles).alias("blocks")
    )
    block = _block(pmod(xxhash64("item"), col("blocks")))
    return lookup_join(members, sizes, ["group"]).withColumn("block", block)


def _block(block_index: Column) -> Column:
    return xxhash64("group", block_index)


def _find_cores(
    candidates: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return a ``core`` id for the items that are close to their block's consensus shingle set.

    Jaccard distance is a metric, so texts within half the allowed distance of one set are all
    linked. Blocks from the same template independently compute the same consensus, and therefore
    the same core id. Single-block groups do not benefit from this.
    """

    def find_core(block: pa.Table) -> pa.Table:
        core_id, similarity = Shingles(
            block["text"].combine_chunks(), shingle_words
        ).consensus()
        core_items = block["item"].to_numpy()[similarity >= (1 + threshold) / 2]
        return pa.table({"item": core_items, "core": np.full(len(core_items), core_id)})

    blocks = candidates.select("block", "item", "text").groupBy("block")
    return blocks.applyInArrow(find_core, "item long, core long")


def _compute_core_links(members: DataFrame) -> DataFrame:
    """Return each item's link count within its core, and the core's smallest item as ``root``."""
    core_items = members.filter(col("core").isNotNull())
    cores = core_items.groupBy("core").agg(
        F.sum("copies").alias("all"), F.min("item").alias("root")
    )
    n_links = (col("all") - col("copies")).alias("links")
    return lookup_join(core_items, cores, ["core"]).select("item", n_links, "root")


def _assign_block_pairs(nodes: DataFrame, members: DataFrame) -> DataFrame:
    """Return ``item``, its ``block``, and each ``other`` block that it is compared with.

    Those are the blocks of every group that it shares a node with, excluding its own core.
    """
    node_groups = (
        nodes.join(members, "item").select("node", "group", "blocks").distinct()
    )
    item_groups = (
        lookup_join(nodes, node_groups, ["node"])
        .select("item", "group", "blocks")
        .distinct()
    )
    return (
        item_groups.join(members.select("item", "block", "core"), "item")
        .filter(~col("group").eqNullSafe(col("core")))
        .withColumn("number", explode(sequence(lit(0), col("blocks") - 1)))
        .select("item", "block", _block(col("number")).alias("other"))
    )


def _verify(seated: DataFrame, threshold: float, shingle_words: int) -> DataFrame:
    """Return the link count and component root of every linked item within each tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        items, copies, blocks = (
            tile[name].to_numpy() for name in ("item", "copies", "block")
        )
        adjacency = (
            Shingles(tile["text"].combine_chunks(), shingle_words).similarities()
            >= threshold
        )
        np.fill_diagonal(adjacency, False)
        if tile["low"][0] != tile["high"][0]:
            adjacency &= blocks[:, None] != blocks
        n_links = np.einsum("ij,j->i", adjacency, copies)
        result = {
            "item": items,
            "links": n_links,
            "root": _find_component_roots(adjacency, items),
        }
        return pa.table({name: values[n_links > 0] for name, values in result.items()})

    tile_keys = {"low": least("block", "other"), "high": greatest("block", "other")}
    tiles = seated.withColumns(tile_keys).drop("other").groupBy(*tile_keys)
    return tiles.applyInArrow(verify_tile, "item long, links long, root long")


def _find_component_roots(adjacency: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Return the smallest item in each item's connected component, by breadth-first search."""
    roots = items.copy()
    unvisited = adjacency.any(axis=1)
    for start in np.argsort(items):
        frontier = np.array([start] if unvisited[start] else [], np.int64)
        while len(frontier):
            roots[frontier], unvisited[frontier] = items[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
