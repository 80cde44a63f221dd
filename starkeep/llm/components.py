"""Connected components of a graph given as links between whole numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkeep.llm.common import staged


def _starred(links: DataFrame) -> DataFrame:
    """Links (a > b) moved closer to each component's smallest node, in two half steps:
    every node first ties its larger neighbours to its least neighbour, then its smaller
    ones and itself."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    larger = both.join(staged(least, "least"), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    larger = staged(larger.distinct(), "links")
    least = staged(larger.groupBy("a").agg(F.min("b").alias("least")), "least")
    smaller = larger.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return staged(smaller.union(least).distinct(), "links")


def _settled(links: DataFrame) -> bool:
    """Whether each node either has one link, to its component's smallest node, or is that node."""
    ends = links.select("a").union(links.select("b").distinct())
    return (ends.groupBy("a").agg(F.count("a").alias("n")).agg(F.max("n")).first()[0] or 0) <= 1


def components(links: DataFrame) -> DataFrame:
    """(id, component) for each node of the links (a, b); a component is named by its
    smallest node.  The links stay distributed and are never more than given; the number
    of rounds grows with the logarithm of a component's size."""
    links = staged(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    while not _settled(links):
        links = _starred(links)
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
