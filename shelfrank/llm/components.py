"""Connected components using alternating large-star and small-star steps (Kiveris et al. 2014).

Each step needs only the minimum neighbor of each node, which is aggregated map-side and then joined back.
Adjacency lists are never collected, and no step increases the edge count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    posexplode,
    when,
)

from shelfrank.llm.layout import Materializer
from shelfrank.operators.skew import lookup_join


def connected_components(raw_edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Return ``id, component_id`` for a two-column edge list, where ``component_id`` is the smallest reachable id.

    The smallest id of each component has no output row. Duplicate edges, self-loops and edges with a null
    endpoint are ignored.
    """
    edges = raw_edges.select(
        greatest(*raw_edges.columns).alias("large"),
        least(*raw_edges.columns).alias("small"),
    )
    edges = materialize(edges.filter(col("large") != col("small")))
    max_rows = edges.count()
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges, max_rows), max_rows))
    return edges.toDF("id", "component_id")


def _smallest_neighbors(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("large").alias(node_col)).agg(
        F.min("small").alias("smallest")
    )


def _large_star(edges: DataFrame, max_rows: int) -> DataFrame:
    """Reconnect each node's larger neighbors to its minimum neighbor."""
    joined = lookup_join(
        edges,
        _smallest_neighbors(edges, "small"),
        ["small"],
        "left",
        most_rows=max_rows,
    )
    return joined.select("large", coalesce("smallest", "small").alias("small"))


def _small_star(edges: DataFrame, max_rows: int) -> DataFrame:
    """Connect each node and its other smaller neighbors to its minimum neighbor."""
    joined = lookup_join(
        edges, _smallest_neighbors(edges, "large"), ["large"], most_rows=max_rows
    )
    source_node = when(col("small") == col("smallest"), col("large")).otherwise(
        col("small")
    )
    return joined.select(
        source_node.alias("large"), col("smallest").alias("small")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is either a leaf (a single, smaller neighbor) or a root (only larger neighbors)."""
    endpoints = edges.select(posexplode(array("large", "small")).alias("side", "node"))
    role_counts = endpoints.groupBy("node").agg(
        (count_if(col("side") == 0) + F.max("side")).alias("roles")
    )
    return role_counts.filter(col("roles") > 1).count() == 0
