"""Connected components of a table of links, by contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.llm.scratch import Scratch


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, root) for every node in ``links`` (a, b); nodes have the same root if links connect them.

    In each round every node joins its neighbour of the lowest rank, ranks being
    drawn anew, and links within what has joined vanish. A constant share of the
    nodes goes each time, however long the chains are. A node with very many
    links costs one row per task, since minima are taken before the shuffle.
    """
    links = scratch.keep(links.select("a", "b").where("a <> b").distinct())
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("root", F.col("node"))
    step = 0
    while not links.isEmpty():
        step += 1
        rank = lambda c: F.struct(F.xxhash64(F.lit(step), c).alias("rank"), F.col(c).alias("up"))
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min(rank("b")).alias("low"))
        ups = scratch.keep(lowest.select("a", F.least("low", rank("a"))["up"].alias("up")))
        further = ups.select(F.col("a").alias("up"), F.col("up").alias("top"))
        ups = scratch.keep(ups.join(further, "up").select("a", "top"))
        nodes = nodes.join(ups.withColumnRenamed("a", "root"), "root", "left").select("node", F.coalesce("top", "root").alias("root"))
        nodes = scratch.keep(nodes)
        other = ups.select(F.col("a").alias("b"), F.col("top").alias("top_b"))
        links = links.join(ups, "a").join(other, "b").select(F.col("top").alias("a"), F.col("top_b").alias("b"))
        links = scratch.keep(links.where("a <> b").distinct())
    return nodes
