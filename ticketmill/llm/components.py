"""Connected components of a graph stored as a DataFrame of edges."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketmill.sources.scratch import materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root key to the smallest key in its component, given edges from a `key` to a smaller `root`.

    In each iteration, a node keeps its smallest neighbour and reattaches its other neighbours to it. Every edge is
    then redirected to its target's smallest neighbour (pointer jumping). This roughly halves long paths, and
    converges when every component is a star. Edges into a star's centre are never grouped together: they are
    matched to it in a join that Spark can split if it is skewed.
    """
    min_neighbour = F.min("root").over(Window.partitionBy("key"))
    edges = materialize(
        edges.select("key", "root").distinct().withColumn("lowest", min_neighbour),
        "edges",
    )
    while True:
        is_min_edge = F.col("root") == F.col("lowest")
        next_hops = edges.filter(is_min_edge).select(
            F.col("key").alias("lowest"), F.col("root").alias("onward")
        )
        joined = edges.join(next_hops, "lowest", "left")
        if (
            edges.filter(~is_min_edge).isEmpty()
            and joined.filter("onward IS NOT NULL").isEmpty()
        ):
            return edges.select("key", "root")
        redirected = joined.select(
            F.when(is_min_edge, F.col("key")).otherwise(F.col("root")).alias("key"),
            F.coalesce("onward", "lowest").alias("root"),
        )
        edges = materialize(
            redirected.distinct().withColumn("lowest", min_neighbour), "edges"
        )
