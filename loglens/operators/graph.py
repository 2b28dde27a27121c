"""Connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import remove_saved, save_for_reuse


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node with an edge.

    ``edges`` has the columns ``a`` and ``b`` of one type.  Every round ties the
    larger neighbours of each node, then the smaller ones, to the smallest
    neighbour, so distances shrink exponentially.  The smallest neighbours are
    stored before they are joined to the edges: read from a table, they get an
    exchange of their own, and adaptive execution can split the edges of a node
    that has very many.  A lost executor costs at most one round.
    """
    spark = edges.sparkSession
    folders: list[str] = []

    def saved(df: DataFrame) -> DataFrame:
        out, folder = save_for_reuse(df, "edges")
        folders.append(folder)
        return out

    pairs = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now, before = saved(pairs.distinct()), None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = saved(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")))
        large = saved(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = saved(large.groupBy("a").agg(F.min("b").alias("m")))
        tied = F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))
        after = saved(large.join(least, "a").select(F.explode(tied).alias("e")).select("e.*").where("a != b").distinct())
        while len(folders) > 1:
            remove_saved(spark, folders.pop(0))
        now = after
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        before, same = state, state == before
        if same:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
