"""Connected components of an edge table, by contracting edges into stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import new_work_dir


def _written(frame: DataFrame) -> DataFrame:
    """The table written to the shared work folder and read back, which cuts its lineage."""
    path = new_work_dir(frame.sparkSession, "component-edges")
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of the edges (``a``, ``b``) with the smallest node of its component as ``root``.

    Edges point from the larger to the smaller node.  Every round first links the larger
    neighbours of a node to its smallest neighbour and then does so with the smaller ones;
    this keeps components whole and ends with one edge from each node to its root.  The
    rounds grow with the logarithm of the longest path; nothing is gathered to the driver
    but counts.
    """
    oriented = _written(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        least = oriented.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n"))
        inner = oriented.select(F.col("b").alias("a")).distinct()
        loose = least.where("n > 1").select("a").union(inner.join(least, "a", "left_semi"))
        if loose.isEmpty():
            roots = oriented.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
            return oriented.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
        both = oriented.union(oriented.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        rest = larger.join(smallest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        oriented = _written(rest.union(smallest.select("a", F.col("m").alias("b"))).distinct())
