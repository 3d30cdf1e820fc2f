"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilmesh.functions.sql import aliased_columns
from vigilmesh.llm.narrow_tables import narrow_checkpoint
from vigilmesh.operators.lookups import lookup_join


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions as ``node`` and ``other``, dropping self-loops."""
    edges = edges.toDF("node", "other").where("node != other")
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` with its ``root``, the smallest node in its component.

    Neighbours are only aggregated, never collected into lists, so components can be of any size.
    The number of iterations is logarithmic in the length of the longest path.
    """
    while True:
        neighbours = symmetrize_edges(edges)
        min_max_aggs = aliased_columns(low="min(other)", high="max(other)")
        neighbour_bounds = narrow_checkpoint(
            neighbours.groupBy("node").agg(*min_max_aggs)
        )
        # Converged to a star forest once every node with a smaller neighbour has only that one.
        if not neighbour_bounds.where("low < node AND low < high").count():
            return neighbour_bounds.selectExpr("node", "least(node, low) AS root")
        large_stars = narrow_checkpoint(
            lookup_join(
                neighbours.where("other > node"), neighbour_bounds, ["node"]
            ).selectExpr("other AS node", "least(node, low) AS other")
        )
        min_neighbours = narrow_checkpoint(
            large_stars.groupBy("node").agg(F.min("other").alias("low"))
        )
        small_stars = lookup_join(large_stars, min_neighbours, ["node"]).selectExpr(
            "IF(other = low, node, other) AS node", "low AS other"
        )
        edges = narrow_checkpoint(small_stars.distinct())
