"""Connected components by alternating star contractions (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
)

from fleetscope.operators.joins import lookup_join
from fleetscope.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce ``(item, root)`` edges to one edge from each item to its component's minimum.

    The minimum item of a component has no row. The number of iterations is logarithmic in the
    size of the largest component, the edge count never grows, and no task materializes an
    adjacency list.
    """
    edges = checkpoint(_orient_edges(edges, "item", "root"))
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    return edges


def _orient_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    endpoints = greatest(src, dst).alias("item"), least(src, dst).alias("root")
    return edges.filter(col(src) != col(dst)).select(*endpoints).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every item with a root has exactly one and is not itself a root."""
    endpoints = edges.select(posexplode(array("root", "item")).alias("has_root", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("has_root").alias("has_root"), count("*").alias("n")
    )
    return degrees.filter((col("has_root") == 1) & (col("n") > 1)).count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each item's larger neighbours to the minimum of the item and its neighbours."""
    min_roots = edges.groupBy(col("item").alias("middle")).agg(
        F.min("root").alias("least")
    )
    paths = lookup_join(
        edges.withColumnRenamed("root", "middle"), min_roots, ["middle"], "left"
    )
    return paths.select("item", coalesce("least", "middle").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each item and its smaller neighbours to their minimum."""
    min_roots = edges.groupBy("item").agg(F.min("root").alias("least"))
    neighbours = lookup_join(edges, min_roots, ["item"]).select(
        col("root").alias("item"), "least"
    )
    return _orient_edges(neighbours.unionByName(min_roots), "item", "least")
