"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from holdfast.llm.scratch import ScratchDirectory
from holdfast.operators.joins import salted_join


def connected_components(edges: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from a ``node`` to a smaller ``root``.

    The smallest node has no output row of its own. The edge count never increases, and the number of iterations
    is logarithmic in the edge count.
    """
    current_edges = scratch.store(
        edges.select("node", "root").filter("root < node").distinct()
    )
    while not _has_converged(current_edges):
        current_edges = scratch.store(
            _small_star(scratch.store(_large_star(current_edges)))
        )
    return current_edges


def _has_converged(edges: DataFrame) -> bool:
    """Check that each node has at most one root and no root points to another node."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, has_root)")
    return (
        endpoints.groupBy("node")
        .agg(expr("max(has_root) = 1 AND count(*) > 1 AS loose"))
        .filter("loose")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    return salted_join(edges, min_neighbours, ["root"], "left").selectExpr(
        "node", "coalesce(smallest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    joined_df = salted_join(edges, min_neighbours, ["node"])
    return joined_df.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()
