"""Weighted PageRank over an edge table, iterated with DataFrame joins and aggregates.

Each iteration joins the current ranks with the normalized out-edges (plus one
"self" row per node, carrying its previous rank, and one row per node without
out-edges, carrying its rank to be spread evenly) and aggregates per
destination.  The rank table is then written to the shared checkpoint folder,
which cuts the lineage (and survives executor loss); the largest rank change is
observed while writing, so one Spark job runs per iteration and only that one
number reaches the driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from farebox.session import new_work_dir


def weighted_pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-12,
    max_iter: int = 1000,
    node_col: str = "id",
) -> DataFrame:
    """Ranks satisfying r(v) = (1-d)/N + d * (sum_u r(u) w(u,v)/W(u) + sum_{u: W(u)=0} r(u)/N).

    ``nodes`` has column ``node_col``; ``edges`` has ``src``, ``dst`` and
    ``weight`` (parallel edges are summed; edges to unknown nodes are ignored).
    Iteration starts from 1/N and stops once no rank moves by more than ``tol``;
    ranks that still move after ``max_iter`` iterations are an error.
    Returns ``node_col, rank``.
    """
    spark = nodes.sparkSession
    work = new_work_dir(spark, "pagerank")
    ids = nodes.select(F.col(node_col).alias("id")).distinct()
    ids.write.parquet(f"{work}/nodes")
    ids = spark.read.parquet(f"{work}/nodes")
    n = ids.count()
    known = ids.select(F.col("id").alias("dst"))
    w = edges.groupBy("src", "dst").agg(F.sum("weight").cast("double").alias("w")).join(known, "dst")
    out_w = w.groupBy("src").agg(F.sum("w").alias("out_total"))
    links = w.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_total")).alias("p"), F.lit("edge").alias("kind"))
    selves = ids.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(0.0).alias("p"), F.lit("self").alias("kind"))
    sinks = ids.join(out_w.select(F.col("src").alias("id")), "id", "left_anti").select(
        F.col("id").alias("src"), F.lit(None).cast(ids.schema["id"].dataType).alias("dst"), F.lit(0.0).alias("p"), F.lit("sink").alias("kind")
    )
    links.unionByName(selves).unionByName(sinks).write.parquet(f"{work}/links")
    plan = spark.read.parquet(f"{work}/links")
    base = (1.0 - damping) / n

    ranks = ids.select("id", F.lit(1.0 / n).alias("r"))
    for i in range(max_iter):
        emitted = plan.join(ranks.select(F.col("id").alias("src"), "r"), "src").select(
            "dst",
            F.when(F.col("kind") == "edge", F.col("r") * F.col("p")).otherwise(0.0).alias("c"),
            F.when(F.col("kind") == "self", F.col("r")).otherwise(0.0).alias("old"),
            F.when(F.col("kind") == "sink", F.col("r")).otherwise(0.0).alias("lost"),
        )
        per_node = emitted.groupBy("dst").agg(F.sum("c").alias("c"), F.sum("old").alias("old"), F.sum("lost").alias("lost"))
        # A global aggregate: exactly one row, so broadcasting it is bounded.
        lost_total = per_node.agg(F.sum("lost").alias("lost_total")).withColumn("k", F.lit(1))
        new = (
            per_node.where(F.col("dst").isNotNull()).withColumn("k", F.lit(1))
            .join(F.broadcast(lost_total), "k")
            .select(
                F.col("dst").alias("id"),
                (F.lit(base) + F.lit(damping) * (F.col("c") + F.col("lost_total") / F.lit(float(n)))).alias("r"),
                "old",
            )
        )
        obs = Observation(f"pagerank_{uuid.uuid4().hex[:8]}")
        path = f"{work}/ranks_{i:05d}"
        new.observe(obs, F.max(F.abs(F.col("r") - F.col("old"))).alias("delta")).select("id", "r").write.parquet(path)
        ranks = spark.read.parquet(path)
        if obs.get["delta"] <= tol:
            break
    else:
        raise RuntimeError(f"ranks still move by more than {tol} after {max_iter} iterations")
    return ranks.select(F.col("id").alias(node_col), F.col("r").alias("rank"))
