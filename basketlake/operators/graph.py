"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.session import remove_scratch, scratch_location


def _towards_least(edges: DataFrame, of_smaller: bool) -> DataFrame:
    """Link the neighbours of each node to the least node among them and the node itself.

    ``edges`` holds each link once, as (node, least) with node > least. Of each node's neighbours, either
    the smaller ones and the node itself are linked anew (``of_smaller``), or the greater ones. Both keep
    every component connected.
    """
    if of_smaller:
        least = edges.groupBy("node").agg(F.min("least").alias("_to"))
        linked = edges.join(least, "node").select(F.col("least").alias("node"), F.col("_to").alias("least"))
        linked = linked.unionByName(least.withColumnRenamed("_to", "least"))
    else:
        both = edges.unionByName(edges.select(F.col("least").alias("node"), F.col("node").alias("least")))
        least = both.groupBy("node").agg(F.least(F.min("least"), F.col("node")).alias("_to"))
        linked = (edges.select(F.col("least").alias("_centre"), "node")
                  .join(least.withColumnRenamed("node", "_centre"), "_centre")
                  .select("node", F.col("_to").alias("least")))
    return linked.filter(F.col("node") > F.col("least")).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label each node of an undirected graph with the least node of its component: ``node``, ``label``.

    Every round links each node's greater neighbours, then its smaller ones, to the least of them, until
    every component is a star around its least node; the rounds end when one changes nothing, however many
    that takes. Linking the greater neighbours halves long paths, so a path of n nodes in any order
    takes about log n rounds. Each round is written to the shared scratch folder, and the one before
    it removed. Nodes whose only edge leads to themselves are components of their own; edges with a null end
    are ignored.
    """
    spark = edges.sparkSession
    a, b = F.col(src), F.col(dst)
    alone = edges.filter(a == b).select(a.alias("node"))
    links = edges.filter(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("least")).distinct()
    seen, previous = None, None
    while True:
        path = scratch_location(spark, "graph-links")
        links.write.parquet(path)
        links = spark.read.parquet(path)
        if previous:
            remove_scratch(spark, previous)
        previous = path
        mark = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "least")),
                         F.bit_xor(F.xxhash64("least", "node"))).first()
        if mark == seen:
            break
        seen = mark
        links = _towards_least(_towards_least(links, of_smaller=False), of_smaller=True)
    roots = links.select(F.col("least").alias("node")).unionByName(alone).distinct()
    return (links.withColumnRenamed("least", "label")
            .unionByName(roots.join(links, "node", "left_anti").withColumn("label", F.col("node"))))
