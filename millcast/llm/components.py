"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millcast.llm.tables import store
from millcast.operators.joins import join_lookup


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest id in its component, given edges between ids ``a`` and ``b``.

    Root nodes are omitted from the output. The number of iterations is logarithmic in the longest path, the edge
    count never grows, and no node's adjacency list is collected in one place.
    """
    edges = pairs_df.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("node"),
        F.least("a", "b").alias("parent"),
        F.lit(True).alias("moved"),
    )
    edges = store(edges, "edges")
    while not edges.filter("moved").isEmpty():
        edges = store(_small_star(_large_star(edges)), "edges")
    return edges.select("node", F.col("parent").alias("root"))


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    with_grandparent_df = join_lookup(
        edges, _min_parents(edges).withColumnRenamed("node", "parent"), ["parent"]
    )
    return with_grandparent_df.select(
        "node",
        F.coalesce("lowest", "parent").alias("parent"),
        F.col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and attach its other parents to that one."""
    is_extra_parent = F.col("parent") != F.col("lowest")
    reparented_df = join_lookup(edges, _min_parents(edges), ["node"]).select(
        F.when(is_extra_parent, F.col("parent")).otherwise(F.col("node")).alias("node"),
        F.col("lowest").alias("parent"),
        (F.col("moved") | is_extra_parent).alias("moved"),
    )
    return reparented_df.groupBy("node", "parent").agg(F.max("moved").alias("moved"))
