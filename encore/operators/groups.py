"""Groups of rows that are linked through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder in the shared area and read it back.

    Later steps read the files, so a lost executor costs no recomputation
    and values drawn from task order stay as they were written.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of a graph given as rows (a, b) of two longs or two texts.

    Returns (node, root) for every node that has an edge and isn't itself the
    smallest of its component; root is that smallest node.  Alternates two
    steps until nothing changes: every node hands its larger neighbours to
    its smallest one, then its smaller neighbours.  Each round is written, so
    the plan stays short; the number of rounds grows with the logarithm of the
    longest chain.  Joins merge sorted partitions: a broadcast would send a
    share of all nodes through the driver in every round.
    """
    def state(df):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least.hint("merge"), "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b"))))
        edges = stored(small.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
