"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long paths shrink
geometrically, the edge count never grows, and no node's adjacency list is collected in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundcast.operators.joins import null_safe_join
from moundcast.storage.scratch import materialize


def _orient_edges(edges: DataFrame, src: Column | str, dst: Column | str) -> DataFrame:
    """Orient edges from the larger ``node`` to the smaller ``parent``, dropping self-loops and duplicates."""
    directed = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
    )
    return directed.filter(F.col("node") != F.col("parent")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest neighbour, if that is smaller than the parent."""
    min_parents = (
        edges.groupBy("node")
        .agg(F.min("parent").alias("smallest"))
        .withColumnRenamed("node", "parent")
    )
    return _orient_edges(
        null_safe_join(edges, min_parents, ["parent"]),
        "node",
        F.coalesce("smallest", "parent"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other parents to its smallest parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    src = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return _orient_edges(null_safe_join(edges, min_parents, ["node"]), src, "smallest")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one edge."""
    endpoints = edges.select(
        F.stack(F.lit(2), "node", F.lit(True), "parent", F.lit(False)).alias(
            "end", "is_child"
        )
    )
    is_unconverged = F.bool_or("is_child") & (F.count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by its smallest node. That root node has no output row."""
    edges = materialize(_orient_edges(edges, src, dst))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "component")
