"""Groups of linked rows: connected components as joins and minimums, with no group held in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str, max_steps: int = 60) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; a component is named by its smallest node.

    Each step ties every node's larger neighbours to its smallest one, then
    every node to the smallest of its smaller neighbours (the large-star and
    small-star steps), until each component is one star.  Links to oneself are
    left out; repeated links and either direction are fine.  Every step is
    written below ``folder``, so a lost executor does not start all over.
    """

    def saved(df: DataFrame, step: int) -> DataFrame:
        path = f"{folder}/links-{step}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    edges = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), 0)
    before = None
    for step in range(1, max_steps):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        edges = saved(large.join(least, "a").where("b != m").select("b", "m").union(least).toDF("a", "b").distinct(), step)
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = now
    raise RuntimeError("the components did not settle")
