"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.tables import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable id, ``component``, for each ``id`` in ``links`` (a, b).

    Links are turned in rounds until each node points at the smallest node of
    its component: first every node hangs its larger neighbours below its
    smallest neighbour, then its smaller ones. The number of rounds grows with
    the logarithm of the component's size. Links from a node to itself, and
    ones with a null end, connect nothing.
    """
    spark = links.sparkSession
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a is not null and b is not null and a != b")
    links = materialize(spark, links.distinct(), "links")
    before = None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        before = mark
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # each table of smallest neighbours is written, so that Spark can split the rows of a node with many links
        smallest = materialize(spark, both.groupBy("a").agg(F.least(F.min("b"), "a").alias("m")), "links-smallest")
        links = materialize(spark, both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), "links")
        smallest = materialize(spark, links.groupBy("a").agg(F.min("b").alias("m")), "links-smallest")
        lower = links.join(smallest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = materialize(spark, smallest.select("a", F.col("m").alias("b")).unionByName(lower).distinct(), "links")
