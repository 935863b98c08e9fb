"""Connected components by alternating large-star and small-star steps.

Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neither step increases the
edge count or changes connectivity. Together they reduce every component to a star rooted at its
smallest node, in a number of iterations that grows with the logarithm of the component size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    least,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from marketloom.functions.columns import alias_columns
from marketloom.llm.frames import stored

# Salt each node's edges across up to this many join keys to reduce skew.
_N_SALT_BUCKETS = 1024


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for each node that is connected to a smaller node.

    ``edges`` has two columns of node ids, and a component is identified by its smallest node id.
    Edge direction, self-loops, duplicate edges and edges with a null endpoint are ignored. Each
    iteration is materialized, so losing an executor requires recomputing at most one iteration.
    """
    valid_edges = edges.toDF("a", "b").filter(col("a") != col("b"))
    oriented_edges = valid_edges.select(
        *alias_columns(node=greatest("a", "b"), neighbour=least("a", "b"))
    )
    graph = stored(oriented_edges.distinct())
    while not _is_star_forest(graph):
        graph = stored(_small_star(stored(_large_star(graph))))
    return graph.toDF("node", "component")


def _large_star(graph: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = graph.union(graph.select("neighbour", "node"))
    return (
        _with_smallest_neighbour(symmetric_edges)
        .filter(col("neighbour") > col("node"))
        .select(
            *alias_columns(node=col("neighbour"), neighbour=least("smallest", "node"))
        )
    )


def _small_star(graph: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    neighbour = col("neighbour")
    smallest = col("smallest")
    source_node = when(neighbour == smallest, col("node")).otherwise(neighbour)
    return (
        _with_smallest_neighbour(graph)
        .select(*alias_columns(node=source_node, neighbour=smallest))
        .distinct()
    )


def _with_smallest_neighbour(graph: DataFrame) -> DataFrame:
    """Add each node's ``smallest`` neighbour, salting to avoid skew from high-degree nodes."""
    salted = graph.withColumn("salt", pmod(xxhash64("neighbour"), _N_SALT_BUCKETS))
    min_neighbours = (
        salted.groupBy("node", "salt")
        .agg(F.min("neighbour").alias("smallest"))
        .withColumn("smallest", F.min("smallest").over(Window.partitionBy("node")))
    )
    return salted.join(min_neighbours, ["node", "salt"])


def _is_star_forest(graph: DataFrame) -> bool:
    """Check whether every node with an edge to a smaller node has degree 1."""
    endpoints = graph.select(
        posexplode(array("neighbour", "node")).alias("is_upper", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        *alias_columns(upper=F.sum("is_upper"), total=count("*"))
    )
    return degrees.filter((col("upper") > 0) & (col("total") > 1)).count() == 0
