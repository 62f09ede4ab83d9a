"""Compute connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows
logarithmically with the longest path, and the edge count never exceeds that of the input. Each step is an aggregation
and a join, so the neighbours of a high-degree node are never collected in a single task.
"""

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
    when,
)

from navlake.operators.skew import prepare_for_skew_join
from navlake.session import checkpoint


def _select_edges(df: DataFrame, high_col: str, low_col: str) -> DataFrame:
    return df.select(col(high_col).alias("high"), col(low_col).alias("low"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return prepare_for_skew_join(edges.groupBy("high").agg(F.min("low").alias("least")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return edges.join(min_neighbours, "low", "left").select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return _select_edges(
        edges.join(_min_neighbours(edges), "high").withColumn("mover", source),
        "mover",
        "least",
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has either a single outgoing edge and no others, or only incoming edges."""
    endpoints = edges.select(posexplode(array("high", "low")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.min("end").alias("first_end")
    )
    return degrees.filter((col("first_end") == 0) & (col("degree") > 1)).isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node, root`` for a two-column edge list, where ``root`` is the minimum node in the component.

    Root nodes, and therefore isolated nodes, are omitted from the result.
    """
    oriented = edge_list.select(
        greatest(*edge_list.columns).alias("high"),
        least(*edge_list.columns).alias("low"),
    )
    edges = checkpoint(oriented.filter(col("high") != col("low")).distinct())
    while not _has_converged(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")
