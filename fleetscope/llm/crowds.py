"""Split the oversized nodes of an LSH forest without losing any similar pair.

Texts that share boilerplate hash to the same nodes even when they are not near-duplicates, and
comparing them all takes quadratic time. Prefix filtering (Chaudhuri et al., 2006) prunes these
pairs. With shingles sorted by ascending document frequency, the first one that two similar texts
share is in the *prefix* of both: a text's first k + 1 shingles, where k is the most that can go
unmatched at the threshold. A text with only rare shingles in its prefix therefore needs to be
compared only with the few texts whose prefixes overlap its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from fleetscope.llm.blocks import map_blocks
from fleetscope.llm.shingles import Shingles
from fleetscope.llm.staging import staged
from fleetscope.operators.joins import broadcast_if_small, lookup_join

MAX_DOC_FREQUENCY = 128


def split_oversized_nodes(
    nodes: DataFrame,
    texts: DataFrame,
    threshold: float,
    shingle_words: int,
    most_holders: int = MAX_DOC_FREQUENCY,
) -> DataFrame:
    """Return new ``(node, item)`` rows in which similar items that shared a node still share one.

    ``nodes`` has ``node`` and ``item``, and ``texts`` has each item's ``text``. A shingle is rare
    if it occurs in at most ``most_holders`` items of ``nodes``. Each shared rare prefix shingle
    becomes a node; an item keeps its original nodes only if rare shingles do not fill its prefix.
    """
    node_texts = texts.join(
        broadcast_if_small(nodes.select("item").distinct()), "item", "left_semi"
    )
    rare = _rare_shingles(node_texts, shingle_words, most_holders)
    rarest_first = Window.partitionBy("item").orderBy("holders", "shingle")
    ranked = rare.withColumn("after", col("size") - row_number().over(rarest_first))
    in_prefix = (col("after") + 1) / col("size") >= threshold
    ends_prefix = col("after") / col("size") < threshold
    is_shared = col("holders") > 1
    prefixes = staged(ranked.filter(in_prefix & (ends_prefix | is_shared)), "prefixes")

    unsplit = nodes.join(prefixes.filter(ends_prefix), "item", "left_anti")
    shingle_nodes = prefixes.filter(is_shared).select(
        col("shingle").alias("node"), "item"
    )
    return unsplit.select("node", "item").union(shingle_nodes)


def _rare_shingles(
    texts: DataFrame, shingle_words: int, most_holders: int
) -> DataFrame:
    """Return each ``item``, its ``size``, its rare ``shingle`` keys and their document frequency.

    The frequency is in ``holders``. Shingles that are frequent within a block are pre-aggregated
    to one row to avoid hot keys. Hash collisions can only overestimate a frequency.
    """

    def build_postings(items: pa.Array, block: pa.StringArray) -> tuple:
        keys, doc_indices, doc_freqs = Shingles(block, shingle_words).holdings()
        is_rare = doc_freqs <= most_holders
        mask = is_rare | np.concatenate([[True], keys[1:] != keys[:-1]])
        sizes = np.bincount(doc_indices)[doc_indices]
        counts = np.where(is_rare, 1, doc_freqs)
        return tuple(
            values[mask]
            for values in (keys, items.to_numpy()[doc_indices], sizes, counts)
        )

    docs = texts.select(col("item").alias("doc_id"), "text")
    postings = map_blocks(
        docs, build_postings, "shingle long, item long, size long, n long"
    )
    postings = staged(postings, "crowd_shingles")
    counts = postings.groupBy("shingle").agg(F.sum("n").alias("holders"))
    return lookup_join(
        postings.drop("n"), counts.filter(col("holders") <= most_holders), ["shingle"]
    )
