"""Connected components using alternating large-star/small-star steps (Kiveris et al., 2014).

The number of iterations is logarithmic in the component size. A node's neighbours are only
aggregated and joined, never collected into a list, so there is no limit on node degree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.runtime import Store, materialize


def connected_components(
    input_edges: DataFrame, store: Store = materialize
) -> DataFrame:
    """Return the ``component`` of each ``node`` connected to another by a ``(left, right)`` edge.

    A component's id is its smallest node. ``store`` materializes the edges after each iteration.
    """
    endpoints = F.greatest("left", "right").alias("node"), F.least(
        "left", "right"
    ).alias("parent")
    edges = store(input_edges.select(*endpoints).filter("node != parent").distinct())
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)))
    roots = edges.select(F.col("parent").alias("node"), "parent").distinct()
    return edges.union(roots).withColumnRenamed("parent", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_parents = edges.groupBy("node").agg(F.min("parent")).toDF("parent", "smallest")
    joined = edges.join(min_parents, "parent", "left")
    return joined.select(
        "node", F.coalesce("smallest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    parent_edges = (
        edges.join(min_parents, "node")
        .filter("parent != smallest")
        .select("parent", "smallest")
    )
    return min_parents.union(parent_edges).toDF("node", "parent").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return degrees.filter("is_child = 1 AND n > 1").isEmpty()
