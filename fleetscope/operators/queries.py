"""Queries that apply the generic join patterns to the order tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, explode, lit

from fleetscope.operators import joins
from fleetscope.sources.inputs import read_input

_PRICE_THRESHOLDS = [50_000, 60_000, 70_000]


def top_three_per_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top three orders by total price."""
    customers = read_input(spark, data_dir, "customer")
    orders = read_input(spark, data_dir, "orders").withColumnRenamed(
        "o_custkey", "c_custkey"
    )
    by_price_desc = [desc_nulls_last("o_totalprice"), "o_orderkey"]
    return joins.top_n_per_parent(
        customers, orders, ["c_custkey"], by_price_desc, 3
    ).select("c_custkey", "place", "c_name", "o_orderkey", "o_totalprice")


def first_match_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its first line item."""
    orders = read_input(spark, data_dir, "orders")
    line_items = read_input(spark, data_dir, "lineitem").withColumnRenamed(
        "l_orderkey", "o_orderkey"
    )
    line_cols = ["l_linenumber", "l_shipdate", "l_partkey", "l_suppkey"]
    joined_df = joins.join_first_match(
        orders, line_items, ["o_orderkey"], list(map(asc_nulls_last, line_cols))
    )
    return joined_df.select("o_orderkey", "o_custkey", *line_cols)


def parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the orders above each price threshold for every nation in a single join."""
    parameters = read_input(spark, data_dir, "nation").select(
        col("n_nationkey").alias("nation_param"),
        explode(lit(_PRICE_THRESHOLDS)).alias("price_param"),
    )
    orders = read_input(spark, data_dir, "orders").join(
        read_input(spark, data_dir, "customer"), col("o_custkey") == col("c_custkey")
    )
    return joins.parameter_sweep_join(
        orders,
        parameters.distinct(),
        equal=("c_nationkey", "nation_param"),
        greater=("o_totalprice", "price_param"),
    ).select("nation_param", "price_param", "o_orderkey", "c_name", "o_totalprice")
