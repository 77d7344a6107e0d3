"""Connected components of a table of links, by joins and sums alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``links`` (a, b) to one row per linked ``node`` with ``component``, its smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours
    are linked to its smallest one, then its smaller neighbours are. The number
    of links never grows, and chains shorten by about half each time. Each round
    is written below ``folder``, so a lost executor costs one round at most.
    """
    spark = links.sparkSession
    current = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before, turn = None, 0
    while True:
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        root = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(root, "a").select(F.explode(F.array(F.struct("a", F.col("root").alias("b")), F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("l"))
        small.select("l.*").where("a <> b").distinct().write.parquet(f"{folder}/round-{turn}")
        current = spark.read.parquet(f"{folder}/round-{turn}")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return current.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
        before, turn = state, turn + 1
