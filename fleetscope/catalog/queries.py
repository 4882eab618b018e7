"""Catalog reports over the input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.catalog import grants, objects, redundancy, row_size
from fleetscope.sources.inputs import read_input


def table_row_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each table's declared row size in bytes."""
    return row_size.row_sizes(read_input(spark, data_dir, "catalog_tables"))


def unsized_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns whose unknown type or invalid length prevents computing a row size."""
    return row_size.unsized_columns(read_input(spark, data_dir, "catalog_tables"))


def index_width_and_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report relative key size and clustering to identify wide or poorly clustered indexes."""
    return objects.index_shapes(read_input(spark, data_dir, "catalog_tables"))


def index_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each index's key columns and their sort directions."""
    return objects.index_signatures(read_input(spark, data_dir, "catalog_tables"))


def redundant_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the indexes made redundant by another index on the same table."""
    return redundancy.redundant_indexes(read_input(spark, data_dir, "catalog_tables"))


def table_size_and_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's size, reclaimable space and compression ratio per node."""
    return objects.table_sizes(read_input(spark, data_dir, "catalog_tables"))


def column_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the percentage of dictionary-encoded values in each column."""
    return objects.column_encoding(read_input(spark, data_dir, "catalog_tables"))


def catalog_search(
    spark: SparkSession, data_dir: str, pattern: str = "%AT_"
) -> DataFrame:
    """Find tables, columns and indexes whose name matches a LIKE pattern."""
    return objects.search(read_input(spark, data_dir, "catalog_tables"), pattern)


def user_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each user's authorities and how they were granted."""
    return grants.user_authorities(read_input(spark, data_dir, "auth_grants"))


def effective_object_privileges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each user's object privileges, both direct and inherited."""
    return grants.object_privileges(read_input(spark, data_dir, "auth_grants"))


def authorization_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users, groups and roles that hold any grant."""
    return grants.authorization_ids(read_input(spark, data_dir, "auth_grants"))
