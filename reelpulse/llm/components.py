"""Connected components of a link table, found by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.llm.hashtables import run_folder


def connected_components(links: DataFrame) -> DataFrame:
    """Return (id, component) for every id that ``links`` (columns a, b) joins to another one.

    The component is its smallest id. Each round points every id at the smallest
    id among its neighbours, first for the larger neighbours and then for the
    smaller ones; the number of rounds grows with the logarithm of the longest
    chain. Neighbour lists are never gathered: a round needs a minimum per id
    and a join. Rounds are written to the shared folder, so a lost executor
    costs one round. Self links, repeated links and null ends have no effect.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    state = None
    for step in range(1000):
        path = f"{folder}/{step}"
        edges.write.parquet(path)
        edges = spark.read.parquet(path)
        seen = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("bit_xor(hash(a, b))")).first()
        if seen == state or not seen[0]:
            break
        state = seen
        edges = _small_star(_large_star(edges))
    else:
        raise RuntimeError("connected components did not settle")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Point every id and its smaller neighbours, of which there are few, at the smallest of them."""
    least = edges.withColumn("least", F.min("b").over(Window.partitionBy("a")))
    return least.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a > b").distinct()
