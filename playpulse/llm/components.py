"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.llm.tables import WorkTables


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is its smallest node.

    Links are rewired in turns: first every larger neighbour of a node is linked to the
    node's smallest neighbour, then every smaller one. Both turns keep the components and
    shorten the paths, so the links form stars around the smallest nodes after a number of
    turns that grows with the logarithm of the longest path. Each turn is an aggregate and
    a join, with its result written, and only counts reach the driver.

    Links to itself, repeated links and links with a null end are ignored; no links give no rows.
    """
    work = WorkTables(spark, "components")
    a, b = F.col("a"), F.col("b")
    stars = work.save(
        links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links-0"
    )
    state, turn = _state(stars), 0
    while True:
        turn += 1
        both = stars.unionByName(stars.select(b.alias("a"), a.alias("b")))
        # The minima are written so that the join reads two plain exchanges; Spark then
        # splits the partition of a node with very many neighbours.
        low = work.save(both.groupBy("a").agg(F.min("b").alias("low")), f"low-{turn}")
        low = low.select("a", F.least("a", "low").alias("low"))
        large = both.where(b > a).join(low, "a").select(b.alias("a"), F.col("low").alias("b"))
        large = work.save(large.distinct(), f"large-{turn}")

        low = work.save(large.groupBy("a").agg(F.min("b").alias("low")), f"least-{turn}")
        small = large.join(low, "a").where(b != F.col("low")).select(b.alias("a"), F.col("low").alias("b"))
        stars = work.save(small.unionByName(low.select("a", F.col("low").alias("b"))).distinct(), f"links-{turn}")
        for name in (f"links-{turn - 1}", f"low-{turn}", f"large-{turn}", f"least-{turn}"):
            work.drop(name)
        before, state = state, _state(stars)
        if before == state:
            break
    return stars.select(a.alias("node"), b.alias("component")).unionByName(
        stars.select(b.alias("node"), b.alias("component")).distinct()
    )


def _state(links: DataFrame) -> tuple:
    """Tells two tables of distinct links apart."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
